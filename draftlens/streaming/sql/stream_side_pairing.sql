WITH teams AS (
    SELECT DISTINCT * FROM match_feed WHERE datacompleteness = 'complete' AND position = 'team'
)
SELECT b.message_id AS blue_message_id, r.message_id AS red_message_id, gameid, revision,
       b.teamname AS blue_team, r.teamname AS red_team,
       CASE WHEN b.result = 1 AND r.result = 0 THEN 'Blue'
            WHEN b.result = 0 AND r.result = 1 THEN 'Red'
       END AS winner_side,
       CASE winner_side WHEN 'Blue' THEN b.golddiffat15 < 0 WHEN 'Red' THEN r.golddiffat15 < 0 END
           AS comeback
FROM teams b JOIN teams r USING (gameid, revision)
WHERE b.side = 'Blue' AND r.side = 'Red'
  AND r.sent_at BETWEEN b.sent_at - INTERVAL 10 MINUTE AND b.sent_at + INTERVAL 10 MINUTE
