WITH staging AS (
    SELECT league, position, playername,
           len([c FOR c IN [pick1, pick2, pick3, pick4, pick5] IF c <> '' AND position = 'team']) AS picked,
           len([c FOR c IN [ban1, ban2, ban3, ban4, ban5] IF c <> '' AND position = 'team']) AS banned
    FROM match_rows
    WHERE datacompleteness = 'complete'
)
SELECT league, count(*) AS staged_rows, count(*) FILTER (position = 'team') AS team_rows,
       count(playername) FILTER (position <> 'team') AS player_rows,
       count(*) FILTER (position IS NULL) AS no_position,
       count(*) FILTER (position <> 'team' AND playername IS NULL) AS no_playername,
       sum(picked)::BIGINT AS picks, 5 * team_rows - picks AS empty_picks,
       sum(banned)::BIGINT AS bans, 5 * team_rows - bans AS empty_bans
FROM staging
GROUP BY league
