SELECT row_number() OVER (ORDER BY wins / picks DESC, champion)::INT AS place, *,
       100 * wins / picks AS winrate_pct
FROM {{champion_records}}
WHERE picks >= 10
QUALIFY place <= 10
