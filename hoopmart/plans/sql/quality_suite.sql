WITH keys AS (
    SELECT table_name, count(*) FILTER (is_stored) AS stored, count(*) FILTER (NOT is_stored) AS offered,
        CASE table_name WHEN 'players' THEN player_id IS NULL WHEN 'teams' THEN team_id IS NULL
            ELSE player_id || league_id || team_id IS NULL END AS has_null
    FROM table_keys
    GROUP BY table_name, player_id, league_id, team_id
), counts AS (
    SELECT place, table_name, coalesce(sum(offered), 0) AS expected, coalesce(sum(stored), 0) AS actual,
        count(*) FILTER (stored > 1) AS repeats, coalesce(sum(stored) FILTER (has_null), 0) AS null_rows,
        count(*) FILTER (stored = 0) AS missing, count(*) FILTER (offered = 0) AS extra
    FROM (VALUES (1, 'players'), (2, 'teams'), (3, 'career_totals_regular_season')) AS audited(place, table_name)
    LEFT JOIN keys USING (table_name)
    GROUP BY ALL
), orphans AS (
    SELECT 13 AS check_no, 'players.current_team_id' AS link, count(*) AS n
    FROM players ANTI JOIN teams ON team_id = current_team_id WHERE current_team_id IS NOT NULL
    UNION ALL SELECT 14, 'career_totals_regular_season.player_id', count(*)
    FROM facts ANTI JOIN players USING (player_id)
    UNION ALL SELECT 15, 'career_totals_regular_season.team_id', count(*)
    FROM facts ANTI JOIN teams USING (team_id)
)
SELECT place + unnest([0, 3, 6, 9]) AS check_no,
    table_name || unnest(['.row_count', '.duplicate_keys', '.null_keys', '.source_key_reconciliation']) AS name,
    unnest([expected = actual, repeats = 0, null_rows = 0, missing + extra = 0]) AS passed,
    unnest(['expected=' || expected || ', actual=' || actual, 'duplicate_key_groups=' || repeats,
        'null_key_rows=' || null_rows, 'missing_in_db=' || missing || ', extra_in_db=' || extra]) AS detail
FROM counts
UNION ALL SELECT check_no, link || '_relationship', n = 0, 'missing_parent_rows=' || n FROM orphans
