-- Every non-empty subset of every lineup, chosen by the bits of a number.
SELECT league, split, patch, result,
       [lineup[i + 1] FOR i IN range(5) IF (mask >> i) & 1 = 1] AS members
FROM {{lineups}}, range(1, 32) AS masks (mask)
WHERE mask < (1 << len(lineup))
