WITH followed AS (
    SELECT http_status AS after_status, row_number() OVER calls AS calls_so_far,
        lead(http_status NOT BETWEEN 400 AND 599 AND is_object) OVER calls AS has_recovered,
        epoch_us(lead(sent_at) OVER calls) - epoch_us(sent_at) AS gap
    FROM (SELECT DISTINCT * FROM fetch_attempts) AS logged
    JOIN parsed_responses ON endpoint = 'call' AND payload_seq = attempt_id
    WINDOW calls AS (PARTITION BY request_id, logged.request_key ORDER BY attempt_id)
)
SELECT after_status, calls_so_far, count(*) AS calls, count(gap) AS retries,
    count(*) FILTER (has_recovered) AS recovered, avg(gap) / 1000000 AS mean_gap_seconds
FROM followed
GROUP BY ALL
