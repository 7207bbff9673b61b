WITH unit AS (
    SELECT patch, league, champion,
           count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY patch, league)) AS weight
    FROM {{fact_draft_pick}}
    GROUP BY patch, league, champion
)
SELECT patch, one.league AS league1, two.league AS league2,
       count(*) FILTER (one.champion = two.champion) AS shared_champions,
       sum(if(one.champion = two.champion, one.weight * two.weight, 0)) AS similarity
FROM unit one JOIN unit two USING (patch)
WHERE one.league < two.league
GROUP BY ALL
