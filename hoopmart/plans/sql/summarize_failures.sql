SELECT request_key, if(decision = 'ok', 'bad_shape', coalesce(decision, 'exhausted')) AS error, http_status,
    count(*) OVER () AS failed_keys
FROM latest_requests
WHERE row_count IS NULL
QUALIFY row_number() OVER (ORDER BY request_key) <= 5
