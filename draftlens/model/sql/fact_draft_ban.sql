SELECT gameid, league, split, patch, side, teamname, slot AS ban_order, champion
FROM {{draft_actions}}
WHERE NOT is_pick
