-- An expression over a text column named date.
CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}') AND date NOT LIKE '0000%'
     THEN try_cast(left(date, 10) AS DATE) END
