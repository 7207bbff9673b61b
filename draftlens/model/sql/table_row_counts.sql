SELECT 'dim_game' AS table_name, count(*) AS row_count FROM {{dim_game}}
UNION ALL SELECT 'dim_league', count(*) FROM {{dim_league}}
UNION ALL SELECT 'dim_date', count(*) FROM {{dim_date}}
UNION ALL SELECT 'dim_champion', count(*) FROM {{dim_champion}}
UNION ALL SELECT 'fact_player_game', count(*) FROM {{fact_player_game}}
UNION ALL SELECT 'fact_team_game', count(*) FROM {{fact_team_game}}
UNION ALL SELECT 'fact_draft_pick', count(*) FROM {{fact_draft_pick}}
UNION ALL SELECT 'fact_draft_ban', count(*) FROM {{fact_draft_ban}}
UNION ALL SELECT 'fact_champion_stats', count(*) FROM {{fact_champion_stats}}
UNION ALL SELECT 'fact_synergies_duo', count(*) FROM {{fact_synergies_duo}}
