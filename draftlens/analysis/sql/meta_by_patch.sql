WITH rates AS (
    SELECT patch, champion, count(*) FILTER (is_pick) AS picks, count(*) FILTER (NOT is_pick) AS bans,
           100 * count(*) / nullif(any_value(games), 0) AS presence_pct,
           100 * count(*) FILTER (is_pick AND result = 1) / nullif(picks, 0) AS winrate_pct
    FROM {{draft_actions}}
    JOIN (SELECT patch, count(DISTINCT gameid) AS games FROM {{team_rows}} GROUP BY ALL) USING (patch)
    WHERE regexp_full_match(patch, '\d{1,3}\.\d\d')
    GROUP BY patch, champion
)
SELECT *, lag(patch) OVER history AS previous_patch,
       presence_pct - lag(presence_pct) OVER history AS presence_change,
       winrate_pct - lag(winrate_pct) OVER history AS winrate_change
FROM rates
WINDOW history AS (PARTITION BY champion ORDER BY try_cast(patch AS DOUBLE), patch)
