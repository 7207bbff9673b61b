-- Every archived line with its cells by column name, and the reason if it is unreadable.
WITH expected AS (
    SELECT list(column_name) AS all_names,
           list(column_name) FILTER (column_type <> 'VARCHAR') AS numeric_names,
           list(column_name) FILTER (column_type = 'INTEGER') AS int_names
    FROM (DESCRIBE main.match_rows)
), tokens AS (
    SELECT *, rtrim(line_text, chr(13)) AS content,
           regexp_extract_all(content || ',', '("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),', 1) AS raw
    FROM export_lines
), split_lines AS (
    SELECT * EXCLUDE (content, raw),
           CASE WHEN array_to_string(raw, ',') = content AND len(string_split(content, '"')) % 2 = 1
                THEN [nullif(if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f), '')
                      FOR f IN raw]
           END AS fields
    FROM tokens
), bound AS (
    SELECT l.*, h.fields AS header, expected.*,
           map(all_names, [l.fields[list_position(h.fields, n)] FOR n IN all_names]) AS cell
    FROM expected, split_lines l
    LEFT JOIN split_lines h ON h.file_name = l.file_name AND h.line_no = 1
)
SELECT file_name, line_no, line_text, cell,
       CASE WHEN header IS NULL OR NOT list_has_all(header, all_names) THEN 'bad_header'
            WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_fields'
            WHEN len([n FOR n IN numeric_names
                      IF NOT regexp_full_match(cell[n], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                      OR NOT isfinite(try_cast(cell[n] AS DOUBLE))
                      OR (n IN int_names AND cell[n] IS NOT NULL
                          AND try_cast(try_cast(cell[n] AS DOUBLE) AS INT) IS NULL)]) > 0
            THEN 'bad_number'
       END AS reason
FROM bound
WHERE line_no <> 1 OR reason = 'bad_header'
