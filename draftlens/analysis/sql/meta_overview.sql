SELECT champion, count(*) FILTER (is_pick) AS picks, count(*) FILTER (NOT is_pick) AS bans,
       count(*) FILTER (is_pick AND result = 1) AS wins,
       any_value(n) AS total_games,
       100 * count(*) / nullif(total_games, 0) AS presence_pct,
       100 * wins / nullif(picks, 0) AS winrate_pct
FROM {{draft_actions}}, (SELECT count(DISTINCT gameid) AS n FROM {{team_rows}})
GROUP BY champion
