SELECT league, patch, count(*) AS staged_rows, count(*) FILTER (position = 'team') AS team_rows,
       count(DISTINCT gameid) AS games
FROM {{load_staging}}
GROUP BY ALL
