WITH codes AS (
    SELECT vec_id, array_to_string([if(x > 0, '1', '0') FOR x IN embedding], '')::BIT AS code
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])
), distances AS (
    SELECT query.vec_id AS query_id, other.vec_id, bit_count(xor(query.code, other.code))::INT AS distance
    FROM codes query JOIN codes other ON query.vec_id % 20 = 0 AND query.vec_id <> other.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id)::INT AS rank,
       vec_id, distance
FROM distances
QUALIFY rank <= 20
