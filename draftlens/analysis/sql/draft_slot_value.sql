WITH counts AS (
    SELECT side, slot, champion, count(*) FILTER (is_pick) AS picks,
           count(*) FILTER (NOT is_pick) AS bans, count(*) FILTER (is_pick AND result = 1) AS wins
    FROM {{draft_actions}}
    WHERE side IN ('Blue', 'Red')
    GROUP BY ALL
)
SELECT *, 100 * wins / nullif(picks, 0) AS winrate_pct,
       100 * picks / nullif(sum(picks) OVER (PARTITION BY side, champion), 0) AS slot_share_pct
FROM counts
