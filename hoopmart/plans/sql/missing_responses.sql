SELECT season, run_league AS league_id, request_key AS player_id,
    CASE WHEN payload_seq IS NULL THEN 'not_landed'
        WHEN NOT sound THEN 'unsound'
        WHEN is_empty THEN 'empty_object'
        ELSE 'no_rows' END AS reason,
    row_number() OVER (PARTITION BY season, run_league ORDER BY first_listed) AS place
FROM run_answers
WHERE coalesce(row_count, 0) = 0
