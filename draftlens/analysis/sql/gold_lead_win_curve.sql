WITH bands AS (
    SELECT side, try_cast(500 * floor(golddiffat15 / 500) AS BIGINT) AS lead_from, count(*) AS games,
           sum(result)::BIGINT AS wins, avg(100 * result) AS winrate_pct
    FROM {{team_rows}}
    WHERE side IN ('Blue', 'Red') AND result IN (0, 1) AND isfinite(golddiffat15)
    GROUP BY ALL
)
SELECT *, (SELECT 100 * sum(wins) / sum(games) FROM bands above
           WHERE above.side = bands.side AND above.lead_from >= bands.lead_from)
          AS at_least_winrate_pct
FROM bands
