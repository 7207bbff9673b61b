WITH match_rows AS MATERIALIZED {{load_staging}}
SELECT table_name, row_count, row_count AS exported_rows FROM {{table_row_counts}}
UNION ALL
SELECT 'staging', count(*), NULL FROM match_rows
