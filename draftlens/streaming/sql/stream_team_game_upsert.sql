WITH fact_input AS (SELECT *, revision AS carried FROM {{upsert_games}} WHERE position = 'team')
SELECT * RENAME (carried AS revision) FROM {{team_fact_rows}}
