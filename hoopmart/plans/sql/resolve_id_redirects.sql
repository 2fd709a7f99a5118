WITH RECURSIVE pointers AS (
    SELECT request_key AS here, arg_max(player_id, (fetched_at, payload_seq, row_no)) AS there
    FROM valid_careers GROUP BY ALL HAVING here <> there
), visited AS (
    SELECT here AS request_key, there AS next_id, there AS here FROM pointers
    UNION
    SELECT request_key, next_id, there FROM visited JOIN pointers USING (here)
)
SELECT request_key, next_id, any_value(here) FILTER (there IS NULL) AS final_id,
    if(final_id IS NULL, NULL, count(*))::INTEGER AS hops, final_id IS NULL AS endless
FROM visited LEFT JOIN pointers USING (here)
GROUP BY request_key, next_id
