SELECT league, split, patch, count(gameid) AS total_games
FROM (SELECT DISTINCT gameid, league, split, patch FROM {{team_rows}})
GROUP BY ALL
