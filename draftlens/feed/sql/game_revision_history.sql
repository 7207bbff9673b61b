WITH versions AS (
    SELECT gameid, revision, count(*) FILTER (kept) AS complete_rows,
           min(patch) FILTER (kept AND position = 'team') AS patch,
           min(teamname) FILTER (kept AND position = 'team' AND result = 1) AS winner,
           min(sent_at) AS valid_from
    FROM (SELECT DISTINCT *, datacompleteness = 'complete' AS kept FROM match_feed)
    WHERE gameid IS NOT NULL
    GROUP BY ALL
)
SELECT *, (SELECT min(greatest(later.valid_from, versions.valid_from)) FROM versions later
           WHERE later.gameid = versions.gameid AND later.revision > versions.revision) AS valid_to,
       revision = max(revision) OVER (PARTITION BY gameid) AS is_current
FROM versions
