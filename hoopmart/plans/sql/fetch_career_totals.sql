WITH requests AS (
    SELECT request_id, request_key,
        coalesce(arg_min(decision, turn), 'exhausted') AS outcome,
        coalesce(min(turn) FILTER (decision IS NOT NULL), 3)::INTEGER AS attempts,
        list(http_status ORDER BY turn) AS statuses,
        list(payload ORDER BY turn) AS bodies,
        list(try_cast(regexp_extract(retry_after, '^\s*([0-9]+([.][0-9]+)?)\s*$', 1) AS DOUBLE) ORDER BY turn) AS asked
    FROM judged_calls
    GROUP BY ALL
)
SELECT request_id, request_key, outcome, attempts, statuses[attempts] AS http_status,
    if(attempts > 1, coalesce(asked[1], 1), 0) + if(attempts > 2, coalesce(asked[2], 2), 0) AS wait_seconds,
    if(outcome = 'ok', bodies[attempts], NULL) AS payload
FROM requests
