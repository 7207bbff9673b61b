WITH records AS (
    SELECT patch, count(*) AS games, sum(result)::BIGINT AS wins, avg(result) AS rate,
           1.96 ** 2 / games AS pad, sqrt(pad * rate * (1 - rate) + pad ** 2 / 4) AS reach
    FROM (SELECT DISTINCT * FROM {{team_rows}})
    WHERE side = 'Blue' AND result IN (0, 1)
    GROUP BY patch
)
SELECT patch, games, wins, 100 * rate AS winrate_pct,
       100 * (rate + pad / 2 - reach) / (1 + pad) AS low_pct,
       100 * (rate + pad / 2 + reach) / (1 + pad) AS high_pct,
       CASE WHEN low_pct > 50 THEN 'Blue' WHEN high_pct < 50 THEN 'Red' END AS favoured_side
FROM records
