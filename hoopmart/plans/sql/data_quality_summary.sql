WITH counts AS (
    SELECT 'players' AS name, 'distinct_player_ids' AS label,
        [count(*), count(DISTINCT player_id), count(*) - count(player_id)] AS numbers
    FROM players
    UNION ALL
    SELECT 'teams', 'distinct_team_ids', [count(*), count(DISTINCT team_id), count(*) - count(team_id)] FROM teams
    UNION ALL
    SELECT 'career_totals_regular_season', 'distinct_keys',
        [count(*), count(DISTINCT key), count(*) FILTER (list_count(key) < 3)]
    FROM (SELECT [player_id::VARCHAR, league_id, team_id::VARCHAR] AS key FROM facts)
)
SELECT name || '.' || unnest(['row_count', label, 'null_key_rows']) AS metric, unnest(numbers) AS value FROM counts
UNION ALL
SELECT 'players_without_career_totals', count(*) FROM players ANTI JOIN facts USING (player_id)
