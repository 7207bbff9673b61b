-- Team rows with the sorted set of their picks.
SELECT *, list_sort(list_distinct([c FOR c IN [pick1, pick2, pick3, pick4, pick5] IF c <> '']))
          AS lineup
FROM {{team_rows}}
WHERE len(lineup) > 0
