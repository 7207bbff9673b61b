SELECT t.patch, games,
       count(DISTINCT champion) FILTER (is_pick) AS picked_champions,
       count(DISTINCT champion) FILTER (NOT is_pick) AS banned_champions,
       count(DISTINCT champion) AS present_champions
FROM (SELECT patch, count(DISTINCT gameid) AS games FROM {{team_rows}} GROUP BY ALL) t
LEFT JOIN {{draft_actions}} d ON t.patch IS NOT DISTINCT FROM d.patch
GROUP BY ALL
