WITH sides AS (
    SELECT *, sum(result) OVER (PARTITION BY league, split, teamname) AS season_wins
    FROM {{decided_sides}}
    WHERE playoffs = 0
), records AS (
    SELECT own.league, own.split, own.teamname, count(*) AS games,
           count(*) FILTER (own.result = 1) AS wins, count(*) FILTER (own.result = 0) AS losses,
           count(*) FILTER (own.result = 1 AND own.season_wins = other.season_wins) AS tiebreak_wins
    FROM sides own JOIN sides other ON own.gameid = other.gameid AND own.side <> other.side
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY league, split ORDER BY wins DESC, tiebreak_wins DESC)::INT AS place
FROM records
