WITH games AS (SELECT count(*) AS n FROM {{dim_game}}), sizes AS {{table_row_counts}},
players AS {{player_rows}}, lost AS {{orphan_keys}},
-- The least rows that the tables of a full season have.
least_rows (table_name, low) AS (VALUES
    ('dim_game', 1000), ('dim_league', 10), ('dim_champion', 50), ('fact_player_game', 10000),
    ('fact_champion_stats', 1000), ('fact_synergies_duo', 500)
), outcomes (check_name, severity, observed, low, high) AS (
    SELECT table_name, 'error', row_count::DOUBLE, low::DOUBLE, NULL::DOUBLE
    FROM sizes JOIN least_rows USING (table_name)
    UNION ALL SELECT 'player_cardinality', 'error', (SELECT count(*) FROM players), 10 * n, 10 * n
    FROM games
    UNION ALL SELECT 'team_cardinality', 'error', (SELECT count(*) FROM {{team_rows}}), 2 * n, 2 * n
    FROM games
    UNION ALL SELECT 'global_winrate', 'error', round(1000 * sum(result) / count(result)) / 10, 40, 60
    FROM players
    UNION ALL SELECT 'max_presence', 'error', max(presence_pct), NULL, 200
    FROM {{fact_champion_stats}}
    UNION ALL SELECT 'pick_coverage', 'warning', 10 * row_count / nullif(n, 0), 95, 105
    FROM sizes, games WHERE table_name = 'fact_draft_pick'
    UNION ALL SELECT 'null_gameid', 'warning', avg(if(gameid IS NULL, 100, 0)), NULL, 0 FROM players
    UNION ALL SELECT 'null_result', 'warning', avg(if(result IS NULL, 100, 0)), NULL, 1 FROM players
    UNION ALL SELECT 'null_dpm', 'warning', avg(if(dpm IS NULL, 100, 0)), NULL, 5 FROM players
    UNION ALL SELECT 'blank_champion', 'warning', avg(if(champion <> '', 0, 100)), NULL, 1
    FROM {{fact_draft_pick}}
    UNION ALL SELECT 'pick_orphans', 'warning', coalesce(sum(fact_rows), 0), NULL, 0
    FROM lost WHERE fact_table = 'fact_draft_pick'
    UNION ALL SELECT 'game_orphans', 'warning', coalesce(sum(fact_rows), 0), NULL, 0
    FROM lost WHERE fact_table = 'fact_player_game'
    UNION ALL SELECT 'blue_winrate', 'warning', round(1000 * sum(result) / count(result)) / 10, 45, 65
    FROM {{team_rows}} WHERE side = 'Blue'
)
SELECT *, observed IS NOT NULL AND (low IS NULL OR observed >= low)
          AND (high IS NULL OR observed <= high) AS passed
FROM outcomes
