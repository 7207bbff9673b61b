WITH cells AS (
    SELECT league, split, patch, champion, total_games,
           count(*) FILTER (is_pick) AS picks,
           (sum(result) FILTER (is_pick))::BIGINT AS wins,
           count(total_games) FILTER (NOT is_pick) AS bans
    FROM {{draft_actions}} LEFT JOIN {{games_per_slice}} USING (league, split, patch)
    GROUP BY ALL
)
SELECT league, split, patch, champion,
       (SELECT primary_role FROM {{dim_champion}} WHERE champion_name = champion) AS primary_role,
       picks, wins, bans,
       round(1000 * picks / nullif(total_games, 0)) / 10 AS pick_rate_pct,
       round(1000 * bans / nullif(total_games, 0)) / 10 AS ban_rate_pct,
       round(1000 * (picks + bans) / nullif(total_games, 0)) / 10 AS presence_pct,
       round(1000 * wins / picks) / 10 AS winrate_pct,
       total_games
FROM cells
WHERE picks > 0
