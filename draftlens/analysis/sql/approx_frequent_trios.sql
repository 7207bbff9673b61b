SELECT members[1] AS champ1, members[2] AS champ2, members[3] AS champ3, count(*) AS games, lineups
FROM {{lineup_subsets}}, (SELECT count(*) AS lineups FROM {{lineups}})
WHERE len(members) = 3
GROUP BY ALL
HAVING games >= lineups / 500
