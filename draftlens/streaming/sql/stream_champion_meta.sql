WITH match_rows AS {{current_messages}}
SELECT patch, champion, count(*) FILTER (is_pick) AS picks, count(*) FILTER (NOT is_pick) AS bans,
       count(*) FILTER (is_pick AND result = 1) AS wins, 100 * wins / nullif(picks, 0) AS winrate_pct
FROM {{draft_actions}}
GROUP BY patch, champion
