WITH keyed AS (
    SELECT 'roster_rows' AS dataset, payload_seq, row_no, typed.person_id::VARCHAR AS key
    FROM extract_roster AS typed JOIN roster_rows USING (payload_seq, row_no)
    UNION ALL
    SELECT 'career_rows', payload_seq, row_no, typed.player_id || '|' || typed.league_id || '|' || typed.team_id
    FROM extract_careers AS typed JOIN career_rows USING (payload_seq, row_no)
), grouped AS (
    SELECT dataset, key, list(number ORDER BY number) AS numbers, key IS NOT NULL AND count(*) > 1 AS repeated
    FROM (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY payload_seq, row_no) AS number FROM keyed)
    GROUP BY dataset, key
), counted AS (
    SELECT dataset, coalesce(sum(len(numbers)), 0)::BIGINT AS row_count,
        coalesce(any_value(len(numbers)) FILTER (key IS NULL), 0) AS null_key_rows,
        coalesce(any_value(numbers[:5]) FILTER (key IS NULL), []) AS null_sample,
        count(*) FILTER (repeated) AS duplicate_key_groups,
        coalesce(list(key ORDER BY numbers[1]) FILTER (repeated), [])[:5] AS duplicate_sample
    FROM (SELECT unnest(['roster_rows', 'career_rows']) AS dataset) LEFT JOIN grouped USING (dataset)
    GROUP BY dataset
)
SELECT dataset,
    CASE WHEN null_key_rows > 0 THEN 'null_keys'
        WHEN duplicate_key_groups > 0 THEN 'duplicate_keys'
        WHEN row_count = 0 AND dataset = 'roster_rows' THEN 'empty'
        ELSE 'passed' END AS verdict,
    * EXCLUDE (dataset)
FROM counted
