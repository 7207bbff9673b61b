WITH games AS (
    SELECT *, if(day = lag(day) OVER meetings AND game > lag(game) OVER meetings, 0, 1) AS opens
    FROM {{decided_sides}}
    WHERE day IS NOT NULL AND teamname < opponent
    WINDOW meetings AS (PARTITION BY teamname, opponent ORDER BY date, gameid)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY teamname, opponent ORDER BY date, gameid) AS series
    FROM games
)
SELECT any_value(gameid) FILTER (opens = 1) AS first_gameid, min(day) AS date,
       teamname AS team1, opponent AS team2, count(*) AS games,
       count(*) FILTER (result = 1) AS team1_wins, count(*) FILTER (result = 0) AS team2_wins,
       CASE sign(team1_wins - team2_wins) WHEN 1 THEN teamname WHEN -1 THEN opponent END AS winner
FROM numbered
GROUP BY teamname, opponent, series
