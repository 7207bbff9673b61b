SELECT * FROM match_rows
WHERE datacompleteness = 'complete' AND position <> 'team' AND playername IS NOT NULL
