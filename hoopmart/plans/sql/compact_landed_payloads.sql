WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY season, league_id, request_key ORDER BY fetched_at, payload_seq)
        - row_number() OVER (PARTITION BY season, league_id, request_key, payload ORDER BY fetched_at, payload_seq)
        AS island
    FROM career_payloads
)
SELECT arg_min(payload_seq, (fetched_at, payload_seq)) AS payload_seq, request_key, season, league_id,
    min(fetched_at) AS fetched_at, max(fetched_at) AS last_fetched_at, count(*) AS copies
FROM numbered
GROUP BY season, league_id, request_key, payload, island
