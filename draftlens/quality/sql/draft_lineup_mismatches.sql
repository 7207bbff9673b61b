WITH drafted AS (
    SELECT DISTINCT gameid, side, champion FROM {{fact_draft_pick}}
), played AS (
    SELECT DISTINCT gameid, side, champion FROM match_rows
    WHERE datacompleteness = 'complete' AND position <> 'team' AND champion <> ''
)
SELECT *, 'not_played' AS problem
FROM (FROM drafted EXCEPT FROM played) SEMI JOIN played USING (gameid, side)
UNION ALL
SELECT *, 'not_drafted'
FROM (FROM played EXCEPT FROM drafted) SEMI JOIN drafted USING (gameid, side)
