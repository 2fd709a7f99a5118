WITH calls AS (
    SELECT DISTINCT attempt_id, request_key, floor(epoch(sent_at) / 600)::BIGINT AS slot,
        coalesce(http_status IN (403, 429), false) AS is_refused
    FROM fetch_attempts
), blocked AS (
    SELECT slot, slot - row_number() OVER (ORDER BY slot) AS episode
    FROM calls GROUP BY slot HAVING 4 * count_if(is_refused) >= count(*)
)
SELECT to_timestamp(min(slot) * 600) AS started_at, to_timestamp(max(slot) * 600 + 600) AS ended_at,
    count(*) AS attempts, count(*) FILTER (is_refused) AS refused,
    count(DISTINCT request_key) FILTER (is_refused) AS players_hit
FROM calls JOIN blocked USING (slot)
GROUP BY episode
