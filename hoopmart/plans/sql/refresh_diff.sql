WITH versions AS (
    SELECT player_id, false AS is_new, COLUMNS(* EXCLUDE (player_id, source_season))::VARCHAR FROM players
    UNION ALL
    SELECT player_id, true, COLUMNS(* EXCLUDE (player_id, source_season))::VARCHAR FROM newest_players
), fields AS (
    SELECT * FROM versions UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (player_id, is_new))))
)
SELECT player_id, field, 'changed' AS change, earlier.text AS old_value, later.text AS new_value
FROM fields AS earlier JOIN fields AS later USING (player_id, field)
WHERE later.is_new AND NOT earlier.is_new AND earlier.text IS DISTINCT FROM later.text
UNION ALL
SELECT player_id, NULL, if(bool_or(is_new), 'added', 'removed'), NULL, NULL
FROM versions GROUP BY player_id HAVING count(*) = 1
