WITH taken AS (
    SELECT result, unnest(['blood', 'dragon', 'herald', 'baron']) AS objective,
           unnest([firstblood, firstdragon, firstherald, firstbaron]) AS flag
    FROM {{team_rows}}
    WHERE result IN (0, 1)
)
SELECT objective, count(result) AS games, count(*) FILTER (result = 1) AS wins,
       avg(100 * result) AS winrate_pct
FROM (VALUES ('blood'), ('dragon'), ('herald'), ('baron')) AS objectives (objective)
LEFT JOIN (FROM taken WHERE flag = 1) USING (objective)
GROUP BY ALL
