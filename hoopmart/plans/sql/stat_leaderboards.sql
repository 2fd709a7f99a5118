WITH entries AS (
    SELECT * FROM (SELECT * EXCLUDE (min, fg_pct, fg3_pct, ft_pct) FROM facts)
    UNPIVOT (stat_value FOR stat IN (COLUMNS(* EXCLUDE (player_id, league_id, team_id))))
)
SELECT league_id, stat, rank() OVER (PARTITION BY league_id, stat ORDER BY stat_value DESC)::INTEGER AS place,
    player_id, team_id, display_first_last, stat_value
FROM entries JOIN players USING (player_id)
QUALIFY place <= 10
