WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([request_key, player_id]) AS here, unnest([player_id, request_key]) AS there
    FROM valid_careers WHERE player_id <> request_key
), reach AS (
    SELECT here AS player_id, here FROM links
    UNION
    SELECT player_id, there FROM reach JOIN links USING (here)
)
SELECT player_id, min(here) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
