-- The messages of each fed game's highest revision, each once.
SELECT * FROM (SELECT DISTINCT * FROM match_feed WHERE gameid IS NOT NULL)
QUALIFY revision = max(revision) OVER (PARTITION BY gameid)
