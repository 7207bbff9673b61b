-- Both team rows of every decided game, with the opponent and what the Blue row says of the game.
WITH sides AS (
    SELECT * FROM (SELECT DISTINCT * FROM {{team_rows}} WHERE gameid IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY gameid) = 2
), games AS (
    SELECT b.gameid, b.league, b.split, b.playoffs, b.patch, b.date, b.game,
           b.teamname AS blue, r.teamname AS red
    FROM sides b JOIN sides r USING (gameid)
    WHERE b.side = 'Blue' AND r.side = 'Red'
      AND b.result IN (0, 1) AND r.result IN (0, 1) AND b.result <> r.result
      AND b.teamname <> '' AND r.teamname <> '' AND b.teamname <> r.teamname
)
SELECT g.* EXCLUDE (blue, red), s.side, s.teamname, s.result,
       if(s.side = 'Blue', red, blue) AS opponent,
       [pick1, pick2, pick3, pick4, pick5] AS picked, [ban1, ban2, ban3, ban4, ban5] AS banned
FROM (SELECT *, {{game_day}} AS day FROM games) g JOIN sides s USING (gameid)
