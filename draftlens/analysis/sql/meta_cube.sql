WITH counts AS (
    SELECT grouping(league, split, patch) AS level, league, split, patch, champion,
           count(*) FILTER (is_pick) AS picks, count(*) FILTER (NOT is_pick) AS bans,
           count(*) FILTER (is_pick AND result = 1) AS wins
    FROM {{draft_actions}}
    GROUP BY champion, CUBE (league, split, patch)
), totals AS (
    SELECT grouping(league, split, patch) AS level, league, split, patch,
           count(DISTINCT gameid) AS total_games
    FROM {{team_rows}}
    GROUP BY CUBE (league, split, patch)
)
SELECT c.level & 4 > 0 AS all_leagues, c.level & 2 > 0 AS all_splits, c.level & 1 > 0 AS all_patches,
       c.* EXCLUDE (level), total_games,
       100 * (picks + bans) / nullif(total_games, 0) AS presence_pct
FROM counts c JOIN totals t
  ON c.level = t.level AND c.league IS NOT DISTINCT FROM t.league
 AND c.split IS NOT DISTINCT FROM t.split AND c.patch IS NOT DISTINCT FROM t.patch
