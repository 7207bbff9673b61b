SELECT league, count(*) AS ahead_games, avg(golddiffat15) AS avg_lead, sum(result)::BIGINT AS wins,
       avg(100 * result) AS ahead_winrate_pct
FROM {{team_rows}}
WHERE golddiffat15 > 0 AND NOT isnan(golddiffat15) AND result IN (0, 1)
GROUP BY ALL
