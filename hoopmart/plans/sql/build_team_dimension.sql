SELECT * FROM described_teams FULL JOIN (SELECT DISTINCT team_id FROM valid_careers) USING (team_id)
