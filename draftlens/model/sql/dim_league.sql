-- The domestic leagues of each region, spelled as in the export.
WITH regions (region, members) AS (VALUES
    ('Korea', ['LCK', 'LCK CL']),
    ('China', ['LPL', 'LDL']),
    ('Europe', ['LEC', 'EMEA Masters']),
    ('North America', ['LCS', 'LCS Challengers', 'NACL']),
    ('Latin America', ['LLA']),
    ('Brazil', ['CBLOL', 'CBLOL Academy']),
    ('Pacific', ['PCS']),
    ('Japan', ['LJL']),
    ('Turkey', ['TCL']),
    ('Oceania', ['LCO']),
    ('Vietnam', ['VCS'])
)
SELECT league,
       coalesce(region, if(regexp_matches(league, 'MSI|Worlds'), 'International', 'Other')) AS region
FROM (SELECT league FROM match_rows WHERE datacompleteness = 'complete' GROUP BY league)
LEFT JOIN (SELECT region, unnest(members) AS league FROM regions) USING (league)
