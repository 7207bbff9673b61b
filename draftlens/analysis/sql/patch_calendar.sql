WITH dated AS (
    SELECT gameid, league, patch, {{game_day}} AS day FROM {{team_rows}} WHERE league IS NOT NULL
)
SELECT league, patch, min(day) AS first_day, max(day) AS last_day, count(DISTINCT gameid) AS games,
       min(day - released)::INT AS days_behind
FROM dated JOIN (SELECT patch, min(day) AS released FROM dated GROUP BY ALL) USING (patch)
WHERE day IS NOT NULL
GROUP BY ALL
