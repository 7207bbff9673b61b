WITH teams AS (
    SELECT gameid, {{game_day}} AS day FROM {{team_rows}} WHERE gameid IS NOT NULL
), spans AS (
    SELECT last_day, count(DISTINCT gameid) AS games
    FROM (SELECT DISTINCT day AS last_day FROM teams)
    JOIN teams ON day BETWEEN last_day - 13 AND last_day
    GROUP BY ALL
), actions AS (
    SELECT champion, is_pick, {{game_day}} AS day FROM {{draft_actions}} WHERE gameid IS NOT NULL
)
SELECT last_day AS date, champion, count(*) FILTER (is_pick) AS picks,
       count(*) FILTER (NOT is_pick) AS bans, games, 100 * count(*) / games AS presence_pct
FROM spans JOIN actions ON day BETWEEN last_day - 13 AND last_day
GROUP BY last_day, champion, games
