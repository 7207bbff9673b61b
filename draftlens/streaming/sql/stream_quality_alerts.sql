WITH match_rows AS (SELECT DISTINCT * FROM match_feed)
SELECT to_timestamp(21600 * floor(epoch(sent_at) / 21600)) AS window_start, count(*) AS player_rows,
       avg(if(gameid IS NULL, 100, 0)) AS null_gameid_pct,
       avg(if(result IS NULL, 100, 0)) AS null_result_pct,
       avg(if(dpm IS NULL, 100, 0)) AS null_dpm_pct,
       null_gameid_pct > 0 OR null_result_pct > 1 OR null_dpm_pct > 5 AS alert
FROM {{player_rows}}
GROUP BY 1
