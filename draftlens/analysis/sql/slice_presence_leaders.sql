SELECT league, split, patch, (row_number() OVER leaders)::INT AS place,
       champion, picks, bans, presence_pct, winrate_pct
FROM {{fact_champion_stats}}
WHERE presence_pct IS NOT NULL
WINDOW leaders AS (PARTITION BY league, split, patch ORDER BY presence_pct DESC, champion)
QUALIFY place <= 5
