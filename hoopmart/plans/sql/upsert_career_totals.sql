WITH updates AS (SELECT * EXCLUDE (fetched_at, payload_seq) FROM newest_careers)
SELECT *, 'replaced' AS action FROM updates SEMI JOIN facts USING (player_id, league_id, team_id)
UNION ALL SELECT *, 'inserted' FROM updates ANTI JOIN facts USING (player_id, league_id, team_id)
UNION ALL SELECT *, 'kept' FROM facts ANTI JOIN updates USING (player_id, league_id, team_id)
