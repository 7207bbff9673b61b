-- A condition on a row joined to a saved selection.
(coalesce(len(leagues), 0) = 0 OR list_contains(leagues, league))
AND (coalesce(len(splits), 0) = 0 OR list_contains(splits, split))
