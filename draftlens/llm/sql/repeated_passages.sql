WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position, len(words) AS n_words
    FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS passage
    FROM words
), judged AS (
    SELECT doc_id, word, position,
           position + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat
    FROM windows
), kept AS (
    SELECT * FROM judged
    QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY position ROWS 49 PRECEDING)
), rest AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY position) AS text FROM kept GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN rest USING (doc_id)
