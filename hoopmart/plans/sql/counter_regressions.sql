SELECT payload_seq, row_no, stat, player_id, league_id, team_id,
    lag(current_value) OVER (
        PARTITION BY player_id, league_id, team_id, stat ORDER BY fetched_at, payload_seq, row_no
    ) AS previous_value,
    current_value
FROM (SELECT DISTINCT * FROM valid_careers) UNPIVOT (current_value FOR stat IN (gp, pts, reb, ast))
QUALIFY current_value < previous_value
