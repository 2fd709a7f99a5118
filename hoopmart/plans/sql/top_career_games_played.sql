SELECT player_id, display_first_last, team_label AS current_team, gp,
    coalesce(round(try_cast(min::VARCHAR AS DECIMAL(38, 20)), 1)::DOUBLE, min) AS minutes, pts
FROM labelled_players JOIN facts USING (player_id)
QUALIFY row_number() OVER (ORDER BY gp DESC, display_first_last, player_id, league_id, team_id, pts, min) <= 10
