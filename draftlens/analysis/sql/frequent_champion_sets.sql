SELECT patch, members AS champions, len(members)::INT AS set_size, count(*) AS games,
       count(*) FILTER (result = 1) AS wins, 100 * count(*) / n AS support_pct
FROM {{lineup_subsets}} JOIN (SELECT patch, count(*) AS n FROM {{lineups}} GROUP BY ALL) USING (patch)
WHERE len(members) >= 2
GROUP BY patch, members, n
HAVING games >= 3 AND games >= n / 1000
