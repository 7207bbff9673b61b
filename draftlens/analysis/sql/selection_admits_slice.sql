-- A condition on a row joined to a saved selection.
{{selection_admits_stage}} AND (coalesce(len(patches), 0) = 0 OR list_contains(patches, patch))
