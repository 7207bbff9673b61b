WITH teams AS (
    FROM {{team_rows}}, dashboard_filters WHERE {{selection_admits_slice}}
), actions AS (
    SELECT *, coalesce(len(primary_roles), 0) = 0 OR list_contains(primary_roles, primary_role) AS has_role
    FROM {{draft_actions}} LEFT JOIN {{dim_champion}} ON champion = champion_name, dashboard_filters
    WHERE {{selection_admits_slice}}
), champions AS (
    SELECT filter_id, champion, primary_role, count(*) FILTER (is_pick) AS picks, count(*) - picks AS bans,
           100 * count(*) FILTER (is_pick AND result = 1) / nullif(picks, 0) AS winrate,
           (SELECT nullif(count(DISTINCT gameid), 0) FROM teams t WHERE t.filter_id = a.filter_id) AS games
    FROM actions a
    WHERE has_role
    GROUP BY filter_id, champion, primary_role
), duos AS (
    SELECT filter_id, champ1, champ2, sum(games) AS played, 100 * coalesce(sum(wins), 0) / played AS winrate
    FROM {{fact_synergies_duo}}
    LEFT JOIN {{dim_champion}} one ON champ1 = one.champion_name
    LEFT JOIN {{dim_champion}} two ON champ2 = two.champion_name, dashboard_filters
    WHERE {{selection_admits_stage}}
      AND (coalesce(len(primary_roles), 0) = 0 OR list_contains(primary_roles, one.primary_role)
           OR list_contains(primary_roles, two.primary_role))
    GROUP BY filter_id, champ1, champ2
), panels (filter_id, panel, item, item2, measures, figures) AS (
    SELECT filter_id, 'meta_overview', champion, NULL, ['picks', 'bans', 'presence_pct', 'winrate_pct'],
           [picks, bans, 100 * (picks + bans) / games, winrate]
    FROM champions
    UNION ALL
    SELECT filter_id, 'top_champions_by_winrate', champion, NULL, ['place', 'winrate_pct'],
           [row_number() OVER (PARTITION BY filter_id ORDER BY winrate DESC, champion), winrate]
    FROM champions WHERE picks >= 10
    UNION ALL
    SELECT filter_id, 'top_champions_by_games', champion, NULL, ['place', 'picks'],
           [row_number() OVER (PARTITION BY filter_id ORDER BY picks DESC, champion), picks]
    FROM champions WHERE picks > 0
    UNION ALL
    SELECT filter_id, 'champions_per_patch', patch, NULL, ['picked_champions'], [count(DISTINCT champion)]
    FROM (SELECT filter_id, patch, champion FROM actions WHERE is_pick
          UNION ALL SELECT filter_id, patch, NULL FROM teams)
    GROUP BY filter_id, patch
    UNION ALL
    SELECT filter_id, 'role_explorer', champion, primary_role, ['pick_rate_pct', 'winrate_pct'],
           [100 * picks / games, winrate]
    FROM champions WHERE picks > 0
    UNION ALL
    SELECT filter_id, 'meta_by_patch', champion, patch, ['presence_pct', 'winrate_pct'],
           [100 * count(*) / nullif(any_value(games), 0), avg(if(result = 1, 100, 0)) FILTER (is_pick)]
    FROM actions
    JOIN (SELECT filter_id, patch, count(DISTINCT gameid) AS games FROM teams GROUP BY ALL)
    USING (filter_id, patch)
    WHERE has_role AND regexp_full_match(patch, '\d{1,3}\.\d\d')
    GROUP BY filter_id, champion, patch
    UNION ALL
    SELECT filter_id, 'top_duos', champ1, champ2, ['place', 'games', 'winrate_pct'],
           [row_number() OVER (PARTITION BY filter_id ORDER BY winrate DESC, played DESC, champ1, champ2),
            played, winrate]
    FROM duos
    UNION ALL
    SELECT filter_id, 'gold_diff_by_position', position, NULL,
           ['avg_diff_wins', 'avg_diff_losses', 'ahead_winrate_pct'],
           [avg(golddiffat15) FILTER (result = 1), avg(golddiffat15) FILTER (result = 0),
            avg(100 * result) FILTER (golddiffat15 > 0 AND NOT isnan(golddiffat15))]
    FROM {{player_rows}}, dashboard_filters
    WHERE {{selection_admits_slice}} AND golddiffat15 IS NOT NULL AND result IN (0, 1)
    GROUP BY filter_id, position
    UNION ALL
    SELECT filter_id, 'first_objective_winrate', objective, NULL, ['games', 'winrate_pct'],
           [count(result), avg(100 * result)]
    FROM (FROM dashboard_filters, (VALUES ('blood'), ('dragon'), ('herald'), ('baron')) o (objective))
    LEFT JOIN (
        SELECT filter_id, result,
               unnest([if(firstblood = 1, 'blood', NULL), if(firstdragon = 1, 'dragon', NULL),
                       if(firstherald = 1, 'herald', NULL), if(firstbaron = 1, 'baron', NULL)]) AS objective
        FROM teams WHERE result IN (0, 1)
    ) USING (filter_id, objective)
    GROUP BY filter_id, objective
    UNION ALL
    SELECT filter_id, 'early_game_by_league', league, NULL, ['avg_lead', 'ahead_winrate_pct'],
           [avg(golddiffat15), avg(100 * result)]
    FROM teams
    WHERE golddiffat15 > 0 AND NOT isnan(golddiffat15) AND result IN (0, 1)
    GROUP BY filter_id, league
)
SELECT filter_id, panel, item, item2, unnest(measures) AS measure, unnest(figures) AS value
FROM panels
WHERE measures[1] <> 'place' OR figures[1] <= 10
