WITH numbered AS (
    SELECT teamname, gameid, result,
           row_number() OVER (PARTITION BY teamname ORDER BY date, gameid)::INT AS game_no
    FROM {{decided_sides}}
    WHERE day IS NOT NULL
)
SELECT own.*,
       (count(*) FILTER (past.result = 1 AND past.game_no >= own.game_no - 10))::INT AS prior_wins,
       (own.game_no - coalesce(max(past.game_no) FILTER (past.result <> own.result), 0))
           * if(own.result = 1, 1, -1) AS streak
FROM numbered own
LEFT JOIN numbered past ON past.teamname = own.teamname AND past.game_no < own.game_no
GROUP BY own.teamname, own.gameid, own.result, own.game_no
