WITH players AS (
    SELECT league, split, position, playername, count(*) AS games,
           count(*) FILTER (result = 1) AS wins, count(DISTINCT nullif(champion, '')) AS champions,
           (sum(kills) + sum(assists)) / greatest(1, sum(deaths)) AS kda,
           avg(dpm) AS avg_dpm, avg(cspm) AS avg_cspm, avg(vspm) AS avg_vspm,
           avg(golddiffat15) AS avg_gold_diff15
    FROM (SELECT DISTINCT * FROM {{player_rows}})
    WHERE playername <> '' AND kills IS NOT NULL AND deaths IS NOT NULL AND assists IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY league, split, position ORDER BY kda DESC)::INT AS kda_rank
FROM players
WHERE games >= 3
