WITH match_rows AS MATERIALIZED {{upsert_games}}
SELECT * FROM {{fact_champion_stats}}
