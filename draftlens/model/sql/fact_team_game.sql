WITH fact_input AS (SELECT *, NULL AS carried FROM {{team_rows}})
SELECT * EXCLUDE (carried) FROM {{team_fact_rows}}
