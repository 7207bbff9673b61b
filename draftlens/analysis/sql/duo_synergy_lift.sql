WITH sets AS (
    SELECT members, count(*) AS games, count(*) FILTER (result = 1) AS wins
    FROM {{lineup_subsets}}
    WHERE len(members) <= 2
    GROUP BY ALL
)
SELECT duo.members[1] AS champ1, duo.members[2] AS champ2, duo.games,
       duo.games * (SELECT count(*) FROM {{lineups}}) / (one.games * two.games) AS pick_lift,
       100 * duo.wins / duo.games AS winrate_pct,
       100 * (one.wins - duo.wins) / nullif(one.games - duo.games, 0) AS champ1_apart_pct,
       100 * (two.wins - duo.wins) / nullif(two.games - duo.games, 0) AS champ2_apart_pct
FROM sets duo
JOIN sets one ON one.members = [duo.members[1]]
JOIN sets two ON two.members = [duo.members[2]]
WHERE len(duo.members) = 2 AND duo.games >= 3
