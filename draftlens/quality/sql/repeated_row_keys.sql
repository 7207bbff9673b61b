SELECT gameid, side, position, sum(times)::BIGINT AS copies, count(*) AS versions
FROM (SELECT *, count(*) AS times FROM match_rows GROUP BY ALL)
WHERE datacompleteness = 'complete'
  AND gameid IS NOT NULL AND side IS NOT NULL AND position IS NOT NULL
GROUP BY ALL
HAVING copies > 1
