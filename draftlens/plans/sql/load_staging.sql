SELECT cell['gameid'] AS gameid, cell['datacompleteness'] AS datacompleteness,
       cell['league'] AS league, cell['year']::DOUBLE::INT AS year, cell['split'] AS split,
       cell['playoffs']::DOUBLE::INT AS playoffs, cell['date'] AS date,
       cell['game']::DOUBLE::INT AS game, cell['patch'] AS patch, cell['side'] AS side,
       cell['position'] AS position, cell['playername'] AS playername, cell['teamname'] AS teamname,
       cell['champion'] AS champion, cell['ban1'] AS ban1, cell['ban2'] AS ban2,
       cell['ban3'] AS ban3, cell['ban4'] AS ban4, cell['ban5'] AS ban5, cell['pick1'] AS pick1,
       cell['pick2'] AS pick2, cell['pick3'] AS pick3, cell['pick4'] AS pick4,
       cell['pick5'] AS pick5, cell['gamelength']::DOUBLE::INT AS gamelength,
       cell['result']::DOUBLE::INT AS result, cell['kills']::DOUBLE::INT AS kills,
       cell['deaths']::DOUBLE::INT AS deaths, cell['assists']::DOUBLE::INT AS assists,
       cell['teamkills']::DOUBLE::INT AS teamkills, cell['teamdeaths']::DOUBLE::INT AS teamdeaths,
       cell['firstblood']::DOUBLE::INT AS firstblood,
       cell['firstdragon']::DOUBLE::INT AS firstdragon, cell['dragons']::DOUBLE::INT AS dragons,
       cell['firstherald']::DOUBLE::INT AS firstherald, cell['heralds']::DOUBLE::INT AS heralds,
       cell['void_grubs']::DOUBLE::INT AS void_grubs, cell['firstbaron']::DOUBLE::INT AS firstbaron,
       cell['barons']::DOUBLE::INT AS barons, cell['towers']::DOUBLE::INT AS towers,
       cell['damagetochampions']::DOUBLE AS damagetochampions, cell['dpm']::DOUBLE AS dpm,
       cell['damageshare']::DOUBLE AS damageshare, cell['visionscore']::DOUBLE AS visionscore,
       cell['vspm']::DOUBLE AS vspm, cell['cspm']::DOUBLE AS cspm,
       cell['goldat10']::DOUBLE AS goldat10, cell['golddiffat10']::DOUBLE AS golddiffat10,
       cell['goldat15']::DOUBLE AS goldat15, cell['xpat15']::DOUBLE AS xpat15,
       cell['csat15']::DOUBLE AS csat15, cell['golddiffat15']::DOUBLE AS golddiffat15,
       cell['csdiffat15']::DOUBLE AS csdiffat15
FROM {{judged_lines}}
WHERE reason IS NULL AND cell['datacompleteness'] = 'complete'
