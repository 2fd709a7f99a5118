WITH keys AS (
    SELECT player_id, league_id, team_id, count(*) AS row_count FROM facts GROUP BY ALL
), broken AS (
    SELECT 'null_key' AS violation, * FROM keys WHERE player_id || league_id || team_id IS NULL
    UNION ALL SELECT 'duplicate_key', * FROM keys WHERE row_count > 1
    UNION ALL SELECT 'unknown_player', * FROM keys ANTI JOIN players USING (player_id) WHERE player_id IS NOT NULL
    UNION ALL SELECT 'unknown_team', * FROM keys ANTI JOIN teams USING (team_id) WHERE team_id IS NOT NULL
)
SELECT 'career_totals_regular_season' AS table_name, * FROM broken
UNION ALL
SELECT 'players', 'unknown_team', player_id, NULL, current_team_id, 1
FROM players ANTI JOIN teams ON team_id = current_team_id
WHERE current_team_id IS NOT NULL
