WITH days AS (
    SELECT playername, day, teamname, count(DISTINCT gameid) AS games
    FROM (SELECT *, {{game_day}} AS day FROM {{player_rows}})
    WHERE playername <> '' AND teamname <> '' AND day IS NOT NULL AND gameid IS NOT NULL
    GROUP BY playername, day, teamname
    QUALIFY row_number() OVER (PARTITION BY playername, day ORDER BY games DESC, teamname) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY playername ORDER BY day)
              - row_number() OVER (PARTITION BY playername, teamname ORDER BY day) AS island
    FROM days
)
SELECT playername, row_number() OVER (PARTITION BY playername ORDER BY min(day))::INT AS stint,
       teamname, min(day) AS first_day, max(day) AS last_day, sum(games)::BIGINT AS games
FROM islands
GROUP BY playername, teamname, island
