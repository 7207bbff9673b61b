SELECT gameid, league, year, split, playoffs, day AS date, game AS game_num, patch,
       gamelength AS gamelength_sec, round(gamelength / 6) / 10 AS gamelength_min
FROM (SELECT *, {{game_day}} AS day FROM {{team_rows}})
GROUP BY ALL
