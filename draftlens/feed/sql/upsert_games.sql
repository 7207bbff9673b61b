SELECT * FROM (
    SELECT *, 0 AS revision FROM main.match_rows ANTI JOIN match_feed USING (gameid)
    UNION ALL BY NAME
    SELECT * EXCLUDE (message_id, sent_at) FROM {{current_messages}}
)
WHERE datacompleteness = 'complete'
