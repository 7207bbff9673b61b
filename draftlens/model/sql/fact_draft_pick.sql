SELECT gameid, league, split, patch, side, teamname, result, slot AS pick_order, champion
FROM {{draft_actions}}
WHERE is_pick
