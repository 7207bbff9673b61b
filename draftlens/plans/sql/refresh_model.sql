SELECT item, first_build.total AS count_before, second_build.total AS count_after
FROM {{build_summary}} AS first_build
JOIN (WITH match_rows AS MATERIALIZED {{load_staging}} FROM {{build_summary}}) AS second_build
USING (item)
