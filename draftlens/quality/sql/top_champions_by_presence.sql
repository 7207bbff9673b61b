WITH champions AS (
    SELECT champion, sum(picks)::BIGINT AS picks, sum(bans)::BIGINT AS bans,
           round(sum(round(10 * presence_pct)) / count(presence_pct)) / 10 AS avg_presence,
           round(1000 * sum(wins) / sum(picks)) / 10 AS winrate
    FROM {{fact_champion_stats}}
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY avg_presence DESC NULLS LAST, champion)::INT AS place, *
FROM champions
QUALIFY place <= 5
