SELECT facts.*, display_first_last, current_team_id, team_label AS current_team,
    player.team_city AS current_team_city, player.team_name AS current_team_name,
    ifnull(team_abbreviation, 'UNKNOWN') AS fact_team
FROM facts JOIN labelled_players AS player USING (player_id) LEFT JOIN teams USING (team_id)
