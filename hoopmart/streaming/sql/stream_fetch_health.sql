WITH windowed AS (
    SELECT DISTINCT attempt_id, http_status, elapsed_ms,
        to_timestamp((floor(epoch(sent_at) / 900) - unnest([0, 1, 2, 3])) * 900) AS window_start
    FROM fetch_attempts
)
SELECT window_start, count(*) AS attempts, count(*) - count(http_status) AS transport_errors,
    count(*) FILTER (http_status IN (429, 500, 502, 503, 504)) AS transient_errors,
    count(*) FILTER (http_status = 403) AS denied, avg(elapsed_ms) AS mean_elapsed_ms
FROM windowed
GROUP BY ALL
