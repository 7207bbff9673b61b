SELECT if(is_pick, 'fact_draft_pick', 'fact_draft_ban') AS fact_table, champion AS missing_key,
       count(*) AS fact_rows
FROM {{draft_actions}} ANTI JOIN {{dim_champion}} ON champion = champion_name
GROUP BY ALL
UNION ALL
SELECT 'fact_player_game', gameid, count(*)
FROM {{player_rows}} ANTI JOIN {{dim_game}} USING (gameid)
GROUP BY gameid
