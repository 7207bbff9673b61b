WITH pooled AS (
    SELECT champ1, champ2, sum(games)::BIGINT AS games, coalesce(sum(wins), 0)::BIGINT AS wins
    FROM {{fact_synergies_duo}}
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY wins / games DESC, games DESC, champ1, champ2)::INT AS place, *,
       100 * wins / games AS winrate_pct
FROM pooled
QUALIFY place <= 10
