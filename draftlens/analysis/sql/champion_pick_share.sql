SELECT *, (sum(picks) OVER (PARTITION BY league, split, patch))::BIGINT AS slice_picks,
       100 * picks / slice_picks AS pick_share_pct
FROM (SELECT league, split, patch, champion, count(*) AS picks FROM {{fact_draft_pick}} GROUP BY ALL)
