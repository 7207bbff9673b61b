WITH joined AS (
    SELECT gameid, side, position, playername, champion, kp_raw,
           (SELECT max(teamkills) FROM {{team_rows}} t WHERE t.gameid = p.gameid AND t.side = p.side)
           AS team_kills
    FROM {{fact_player_game}} p
)
SELECT *, 100 * kp_raw::BIGINT / nullif(team_kills, 0) AS kp_pct FROM joined
