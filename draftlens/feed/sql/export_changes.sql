WITH old_rows AS (FROM match_rows WHERE datacompleteness = 'complete'),
new_rows AS (
    SELECT * EXCLUDE (message_id, revision, sent_at) FROM {{current_messages}}
    WHERE datacompleteness = 'complete'
),
gained AS (FROM new_rows EXCEPT ALL FROM old_rows),
lost AS (FROM old_rows EXCEPT ALL FROM new_rows),
games AS (
    SELECT gameid, revision,
           (SELECT count(*) FROM gained WHERE gained.gameid = fed.gameid) AS rows_added,
           (SELECT count(*) FROM lost WHERE lost.gameid = fed.gameid) AS rows_removed
    FROM (SELECT DISTINCT gameid, revision FROM {{current_messages}}) fed
)
SELECT gameid, revision,
       CASE WHEN rows_added = 0 AND rows_removed = 0 THEN 'unchanged'
            WHEN NOT EXISTS (FROM old_rows WHERE old_rows.gameid = games.gameid) THEN 'added'
            WHEN NOT EXISTS (FROM new_rows WHERE new_rows.gameid = games.gameid) THEN 'removed'
            ELSE 'changed'
       END AS status,
       rows_added, rows_removed
FROM games
