SELECT position, count(*) AS player_games,
       avg(golddiffat15) FILTER (result = 1) AS avg_diff_wins,
       avg(golddiffat15) FILTER (result = 0) AS avg_diff_losses,
       count(*) FILTER (golddiffat15 > 0 AND NOT isnan(golddiffat15)) AS ahead_games,
       avg(100 * result) FILTER (golddiffat15 > 0 AND NOT isnan(golddiffat15)) AS ahead_winrate_pct
FROM {{player_rows}}
WHERE golddiffat15 IS NOT NULL AND result IN (0, 1)
GROUP BY ALL
