SELECT endpoint, headers, count(*) AS payloads, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    missing, unknown
FROM wanted_sets
WHERE headers IS NOT NULL
GROUP BY ALL
