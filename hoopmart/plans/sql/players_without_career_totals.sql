SELECT player_id, display_first_last, current_team_id, source_season FROM players ANTI JOIN facts USING (player_id)
