SELECT player_id, display_first_last, team_label AS current_team, gp, pts, reb, ast
FROM labelled_players JOIN facts USING (player_id)
QUALIFY row_number() OVER (ORDER BY pts DESC, display_first_last, player_id, league_id, team_id, gp, reb, ast) <= 10
