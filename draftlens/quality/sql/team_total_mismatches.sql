WITH seats AS (
    SELECT DISTINCT * FROM match_rows
    WHERE datacompleteness = 'complete'
      AND gameid IS NOT NULL AND side IS NOT NULL AND position IS NOT NULL
), figures AS (
    SELECT gameid, side, position = 'team' AS of_team, 'kills' AS measure,
           if(position = 'team', teamkills, kills) AS figure
    FROM seats
    UNION ALL
    SELECT gameid, side, position = 'team', 'deaths', if(position = 'team', teamdeaths, deaths)
    FROM seats
)
SELECT gameid, side, measure, (sum(figure) FILTER (of_team))::BIGINT AS team_value,
       (sum(figure) FILTER (NOT of_team))::BIGINT AS players_sum
FROM figures
GROUP BY ALL
HAVING count(*) = 6 AND count(figure) = 6 AND count(*) FILTER (of_team) = 1
   AND team_value <> players_sum
