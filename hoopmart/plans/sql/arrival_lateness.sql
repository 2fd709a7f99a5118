WITH delays AS (
    SELECT make_timestamp(micros)::DATE AS fetch_day,
        greatest(max(micros) OVER (ORDER BY payload_seq RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) - micros, 0)
            // 1000000 AS lateness
    FROM (SELECT DISTINCT payload_seq, row_no, epoch_us(fetched_at) AS micros FROM career_rows)
)
SELECT fetch_day, count(*) AS row_count, count(*) FILTER (lateness > 0) AS late_rows,
    count(*) FILTER (lateness > 86400) AS over_one_day, max(lateness) AS max_lateness_seconds
FROM delays
GROUP BY ALL
