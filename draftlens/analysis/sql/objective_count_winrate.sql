WITH counted AS (
    SELECT patch, result,
           unnest(['dragons', 'barons', 'heralds', 'void_grubs', 'towers']) AS objective,
           unnest([dragons, barons, heralds, void_grubs, towers]) AS taken
    FROM {{team_rows}}
    WHERE result IN (0, 1)
)
SELECT patch, objective, taken, count(*) AS games, sum(result)::BIGINT AS wins,
       avg(100 * result) AS winrate_pct
FROM counted
WHERE taken IS NOT NULL
GROUP BY ALL
