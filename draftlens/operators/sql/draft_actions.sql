-- One row per pick or ban.
WITH lists AS (
    SELECT *, true AS is_pick, [pick1, pick2, pick3, pick4, pick5] AS entries FROM {{team_rows}}
    UNION ALL
    SELECT *, false, [ban1, ban2, ban3, ban4, ban5] FROM {{team_rows}}
)
SELECT * EXCLUDE (entries) REPLACE (entries[slot] AS champion)
FROM lists, (VALUES (1), (2), (3), (4), (5)) AS slots (slot)
WHERE entries[slot] <> ''
