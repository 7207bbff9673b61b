WITH picked AS {{fact_draft_pick}}, seen AS (
    SELECT league, split, champion AS champ1, champ2, count(*) AS games, sum(result)::BIGINT AS wins
    FROM picked JOIN (SELECT gameid, side, champion AS champ2 FROM picked) USING (gameid, side)
    WHERE champion < champ2
    GROUP BY ALL
)
SELECT *, round(1000 * wins / games) / 10 AS winrate_pct,
       100 * games / sum(games) OVER (PARTITION BY league, split) AS pick_rate_pct
FROM seen
WHERE games >= 3
