WITH RECURSIVE sides AS {{decided_sides}}, reach (teamname, reached) AS (
    SELECT teamname, teamname FROM sides
    UNION
    SELECT reach.teamname, opponent FROM reach JOIN sides ON sides.teamname = reached
), members AS (
    SELECT teamname, min(reached) AS circuit, count(*) AS circuit_teams FROM reach GROUP BY ALL
)
SELECT * FROM members JOIN (
    SELECT circuit, count(DISTINCT gameid) AS circuit_games
    FROM members JOIN sides USING (teamname)
    GROUP BY ALL
) USING (circuit)
