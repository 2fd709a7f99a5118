-- The key of every stored row and of every source row, for all three tables.
SELECT 'players' AS table_name, true AS is_stored, player_id, NULL AS league_id, NULL AS team_id FROM players
UNION ALL SELECT 'players', false, person_id, NULL, NULL FROM valid_roster
UNION ALL SELECT 'teams', true, NULL, NULL, team_id FROM teams
UNION ALL SELECT 'teams', false, NULL, NULL, team_id
    FROM (SELECT team_id FROM described_teams UNION SELECT team_id FROM valid_careers)
UNION ALL SELECT 'career_totals_regular_season', true, player_id, league_id, team_id FROM facts
UNION ALL SELECT 'career_totals_regular_season', false, player_id, league_id, team_id FROM valid_careers
