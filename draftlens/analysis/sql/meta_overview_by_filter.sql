WITH totals AS (
    SELECT filter_id, count(DISTINCT gameid) AS total_games
    FROM {{team_rows}}, dashboard_filters
    WHERE {{selection_admits_stage}}
      AND (coalesce(len(patches), 0) = 0 OR list_contains(patches, patch))
    GROUP BY ALL
), counts AS (
    SELECT filter_id, champion, count(*) FILTER (is_pick) AS picks,
           count(*) FILTER (NOT is_pick) AS bans, count(*) FILTER (is_pick AND result = 1) AS wins
    FROM {{draft_actions}} LEFT JOIN {{dim_champion}} ON champion = champion_name, dashboard_filters
    WHERE {{selection_admits_stage}}
      AND (coalesce(len(patches), 0) = 0 OR list_contains(patches, patch))
      AND (coalesce(len(primary_roles), 0) = 0 OR list_contains(primary_roles, primary_role))
    GROUP BY ALL
)
SELECT *, 100 * (picks + bans) / nullif(total_games, 0) AS presence_pct,
       100 * wins / nullif(picks, 0) AS winrate_pct
FROM counts JOIN totals USING (filter_id)
