-- The first three distinct calls of each request. A decisive one has a decision.
SELECT *, row_number() OVER (PARTITION BY request_id, request_key ORDER BY attempt_id) AS turn,
    CASE WHEN http_status IN (429, 500, 502, 503, 504) THEN NULL
        WHEN http_status BETWEEN 400 AND 599 THEN 'rejected'
        WHEN http_status IS NOT NULL AND json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN 'ok'
    END AS decision
FROM (SELECT DISTINCT * FROM fetch_attempts)
QUALIFY turn <= 3
