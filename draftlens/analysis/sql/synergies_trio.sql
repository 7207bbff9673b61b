WITH seen AS (
    SELECT league, split, members[1] AS champ1, members[2] AS champ2, members[3] AS champ3,
           count(*) AS games, sum(result)::BIGINT AS wins
    FROM {{lineup_subsets}}
    WHERE len(members) = 3
    GROUP BY ALL
)
SELECT *, round(1000 * wins / games) / 10 AS winrate_pct,
       100 * games / sum(games) OVER (PARTITION BY league, split) AS pick_rate_pct
FROM seen
WHERE games >= 3
