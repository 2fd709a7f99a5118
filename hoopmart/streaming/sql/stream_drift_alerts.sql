WITH drifts AS (
    SELECT endpoint, 'missing' AS kind, unnest(missing) AS header, fetched_at, payload_seq FROM wanted_sets
    UNION ALL SELECT endpoint, 'unknown', unnest(unknown), fetched_at, payload_seq FROM wanted_sets
)
SELECT endpoint, kind, header, count(*) AS payloads, min(fetched_at) AS first_seen,
    first(payload_seq ORDER BY fetched_at, payload_seq) AS first_payload_seq, max(fetched_at) AS last_seen
FROM drifts
GROUP BY ALL
