SELECT gameid, league, split, patch, playoffs, side, position, playername, teamname, champion,
       result, kills, deaths, assists, try(kills + assists) AS kp_raw,
       dpm, damageshare AS damage_share, vspm, cspm, damagetochampions AS damage_total,
       goldat15 AS gold_at15, xpat15 AS xp_at15, csat15 AS cs_at15,
       golddiffat15 AS gold_diff15, csdiffat15 AS cs_diff15,
       goldat10 AS gold_at10, golddiffat10 AS gold_diff10
FROM {{player_rows}}
