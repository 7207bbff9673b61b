WITH shapes AS (
    SELECT gameid,
           count(playername) FILTER (position <> 'team') AS player_rows,
           count(*) FILTER (position = 'team') AS team_rows,
           count(DISTINCT side || position) FILTER (
               side IN ('Blue', 'Red') AND position IN ('top', 'jng', 'mid', 'bot', 'sup', 'team')
           ) AS seats
    FROM match_rows
    WHERE datacompleteness = 'complete' AND gameid IS NOT NULL
    GROUP BY ALL
)
SELECT gameid, player_rows, team_rows, coalesce(versions, 0) AS game_rows, seats
FROM shapes
LEFT JOIN (SELECT gameid, count(*) AS versions FROM {{dim_game}} GROUP BY ALL) USING (gameid)
WHERE [player_rows, team_rows, game_rows, seats] <> [10, 2, 1, 12]
