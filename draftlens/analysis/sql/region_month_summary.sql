SELECT region, year(day) AS year, month(day) AS month, count(DISTINCT gameid) AS games,
       avg(gamelength_sec / 60) AS avg_minutes, avg(team_kills) AS avg_team_kills,
       100 * avg(result) FILTER (side = 'Blue') AS blue_winrate_pct
FROM {{fact_team_game}} f
JOIN (SELECT gameid, min(date) AS day FROM {{dim_game}} GROUP BY ALL) USING (gameid)
JOIN {{dim_league}} l ON f.league IS NOT DISTINCT FROM l.league
WHERE day IS NOT NULL
GROUP BY ALL
