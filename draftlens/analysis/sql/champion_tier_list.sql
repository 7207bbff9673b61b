WITH match_rows AS (
    SELECT DISTINCT * FROM main.match_rows
), records AS (
    SELECT patch, primary_role, champion, count(*) AS picks, sum(result)::BIGINT AS wins
    FROM {{fact_draft_pick}} LEFT JOIN {{dim_champion}} ON champion = champion_name
    WHERE result IN (0, 1)
    GROUP BY ALL
), bounds AS (
    SELECT *, wins / picks AS rate, 1.96 ** 2 / picks AS pad,
           round(100 * (rate + pad / 2 - sqrt(pad * rate * (1 - rate) + pad ** 2 / 4)) / (1 + pad), 2)
           AS proven_winrate_pct
    FROM records
)
SELECT * EXCLUDE (rate, pad),
       rank() OVER (PARTITION BY patch, primary_role ORDER BY proven_winrate_pct DESC)::INT AS place
FROM bounds
