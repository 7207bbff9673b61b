WITH played AS (
    SELECT champion, position, count(*) AS times
    FROM match_rows
    WHERE datacompleteness = 'complete' AND position <> 'team' AND champion IS NOT NULL
    GROUP BY ALL
)
SELECT champion AS champion_name, first(position ORDER BY times DESC, position) AS primary_role,
       coalesce(list_position(['top', 'jng', 'mid', 'bot', 'sup'], primary_role), 99) AS role_order
FROM played
GROUP BY champion
