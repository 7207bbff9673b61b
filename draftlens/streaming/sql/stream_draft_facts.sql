WITH match_rows AS (SELECT DISTINCT * FROM match_feed)
SELECT message_id, if(is_pick, 'pick', 'ban') AS action, slot, champion,
       gameid, revision, league, patch, side
FROM {{draft_actions}}
