-- The team fact of a table named fact_input, followed by that table's column carried.
SELECT gameid, league, split, patch, playoffs, side, teamname, result,
       teamkills AS team_kills, teamdeaths AS team_deaths, firstdragon AS first_dragon, dragons,
       firstbaron AS first_baron, barons, firstherald AS first_herald, heralds, void_grubs, towers,
       firstblood AS first_blood, visionscore AS vision_score,
       goldat15 AS gold_at15, golddiffat15 AS gold_diff15,
       gamelength AS gamelength_sec, round(gamelength / 6) / 10 AS gamelength_min, carried
FROM fact_input
