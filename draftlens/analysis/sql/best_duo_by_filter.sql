WITH pooled AS (
    SELECT filter_id, champ1, champ2, sum(games)::BIGINT AS games,
           coalesce(sum(wins), 0)::BIGINT AS wins
    FROM {{fact_synergies_duo}}
    LEFT JOIN {{dim_champion}} one ON champ1 = one.champion_name
    LEFT JOIN {{dim_champion}} two ON champ2 = two.champion_name, dashboard_filters
    WHERE {{selection_admits_stage}}
      AND (coalesce(len(primary_roles), 0) = 0 OR list_contains(primary_roles, one.primary_role)
           OR list_contains(primary_roles, two.primary_role))
    GROUP BY ALL
)
SELECT filter_id, champ1, champ2, games, wins, 100 * wins / games AS winrate_pct
FROM dashboard_filters LEFT JOIN pooled USING (filter_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY filter_id ORDER BY winrate_pct DESC, games DESC, champ1, champ2
)
