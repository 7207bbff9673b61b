SELECT table_name AS item, row_count AS total FROM {{table_row_counts}}
UNION ALL
SELECT severity || 's', count(*) FILTER (NOT passed) FROM {{validate_model}} GROUP BY severity
