WITH laners AS (
    SELECT * FROM (SELECT DISTINCT * FROM match_rows)
    WHERE datacompleteness = 'complete' AND position IN ('top', 'jng', 'mid', 'bot', 'sup')
    QUALIFY count(*) OVER (PARTITION BY gameid, position) = 2
)
SELECT position, own.champion, other.champion AS opponent, count(*) AS games,
       count(*) FILTER (own.result = 1) AS wins, 100 * wins / games AS winrate_pct,
       avg(own.golddiffat15) AS avg_gold_diff15
FROM laners own JOIN laners other USING (gameid, position)
WHERE own.side IN ('Blue', 'Red') AND other.side IN ('Blue', 'Red') AND own.side <> other.side
  AND own.champion <> '' AND other.champion <> ''
GROUP BY position, own.champion, other.champion
HAVING games >= 3
