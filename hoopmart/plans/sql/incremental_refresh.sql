WITH start AS (
    SELECT player_id, league_id, team_id, gp, pts FROM facts
    WHERE player_id IS NOT NULL AND league_id IS NOT NULL AND team_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY player_id, league_id, team_id) = 1
), merged_facts AS (
    SELECT player_id, league_id, team_id, gp, pts FROM newest_careers
    UNION ALL SELECT * FROM start ANTI JOIN newest_careers USING (player_id, league_id, team_id)
), merged_players AS (
    SELECT * FROM newest_players UNION ALL SELECT * FROM players ANTI JOIN newest_players USING (player_id)
), labels AS (
    SELECT team_id AS id, coalesce(teams.team_abbreviation, described_teams.team_abbreviation) AS label
    FROM teams FULL JOIN described_teams USING (team_id)
)
SELECT player_id, league_id, team_id, display_first_last, current_team_id,
    of_player.label AS current_team, of_fact.label AS fact_team, gp, pts
FROM merged_players
LEFT JOIN merged_facts USING (player_id)
LEFT JOIN labels AS of_player ON of_player.id = current_team_id
LEFT JOIN labels AS of_fact ON of_fact.id = team_id
