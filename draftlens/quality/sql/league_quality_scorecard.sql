WITH flagged AS (
    SELECT *, datacompleteness = 'complete' AS kept, kept AND position = 'team' AS of_team,
           kept AND position <> 'team' AND playername IS NOT NULL AS of_player,
           len([c FOR c IN [pick1, pick2, pick3, pick4, pick5] IF c <> '']) AS picks
    FROM match_rows
), leagues AS (
    SELECT league, count(*) AS input_rows, count(*) FILTER (kept) AS complete_rows,
           count(DISTINCT gameid) FILTER (of_team) AS games,
           10 * sum(picks) FILTER (of_team) / nullif(games, 0) AS pick_coverage_pct,
           avg(100 * result::BIGINT) FILTER (of_team AND side = 'Blue') AS blue_winrate_pct,
           avg(if(dpm IS NULL, 100, 0)) FILTER (of_player) AS null_dpm_pct
    FROM flagged
    GROUP BY league
)
SELECT *, if(pick_coverage_pct BETWEEN 95 AND 105, 0, 1)
          + if(blue_winrate_pct BETWEEN 45 AND 65, 0, 1)
          + if(null_dpm_pct BETWEEN 0 AND 5, 0, 1) AS warnings
FROM leagues
