SELECT primary_role, coalesce(role_order, 99) AS role_order, champion, picks, wins,
       100 * picks / (SELECT nullif(count(DISTINCT gameid), 0) FROM {{team_rows}}) AS pick_rate_pct,
       100 * wins / picks AS winrate_pct,
       rank() OVER (PARTITION BY primary_role ORDER BY picks DESC)::INT AS role_rank
FROM {{champion_records}} LEFT JOIN {{dim_champion}} ON champion = champion_name
