SELECT sum(total_games)::BIGINT AS summed_total_games,
       (SELECT count(DISTINCT gameid) FROM {{team_rows}}) AS distinct_games
FROM {{fact_champion_stats}}
