WITH as_text AS (
    SELECT if(position = 'team', 'team', 'player') AS row_kind, COLUMNS(*)::VARCHAR
    FROM match_rows
    WHERE datacompleteness = 'complete' AND position IS NOT NULL
), cells AS (
    SELECT *, if(column_type = 'VARCHAR', NULL, try_cast(cell AS DOUBLE)) AS number
    FROM as_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_kind)))
    JOIN (SELECT column_name, column_type FROM (DESCRIBE match_rows)) USING (column_name)
)
SELECT row_kind, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (cell = '') AS empty_count,
       if(column_type = 'VARCHAR', count(DISTINCT cell), count(DISTINCT number)) AS distinct_count,
       min(number) AS min_value, max(number) AS max_value
FROM cells
GROUP BY row_kind, column_name, column_type
