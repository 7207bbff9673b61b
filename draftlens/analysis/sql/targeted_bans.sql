WITH sides AS (FROM {{decided_sides}} WHERE day IS NOT NULL),
chosen AS (SELECT teamname, day, unnest(picked) AS champion FROM sides),
judged AS (
    SELECT teamname, EXISTS (
        FROM chosen p
        WHERE p.teamname = b.opponent AND p.champion = b.champion AND b.day - p.day BETWEEN 1 AND 14
    ) AS targeted
    FROM (SELECT teamname, opponent, day, unnest(banned) AS champion FROM sides) b
    WHERE champion <> ''
)
SELECT teamname, count(*) AS bans, count(*) FILTER (targeted) AS targeted_bans,
       100 * targeted_bans / bans AS targeted_pct
FROM judged
GROUP BY teamname
