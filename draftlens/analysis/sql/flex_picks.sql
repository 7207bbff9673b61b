SELECT champion, primary_role, position, count(*) AS games,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY champion) AS share_pct,
       avg(if(result = 1, 100, 0)) AS winrate_pct
FROM match_rows JOIN {{dim_champion}} ON champion = champion_name
WHERE datacompleteness = 'complete' AND position <> 'team' AND champion <> ''
GROUP BY champion, primary_role, position
QUALIFY position <> primary_role AND position IN ('top', 'jng', 'mid', 'bot', 'sup')
