SELECT *, (SELECT count(*) FROM newest_players WHERE current_team_id = team_id) AS current_players FROM described_teams
