-- Every landed or logged payload, with its body if that is a JSON object and the entries of its list of sets.
WITH landed AS (
    SELECT 'roster' AS endpoint, * FROM roster_payloads
    UNION ALL BY NAME SELECT 'career' AS endpoint, * FROM career_payloads
    UNION ALL BY NAME SELECT DISTINCT 'call' AS endpoint, attempt_id AS payload_seq, payload FROM fetch_attempts
    UNION ALL BY NAME SELECT DISTINCT 'page' AS endpoint, attempt_id AS payload_seq, payload FROM roster_attempts
), bodies AS (
    SELECT * EXCLUDE (payload),
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END::JSON AS body
    FROM landed
), holders AS (
    SELECT *, len(json_keys(body)) = 0 AS is_empty,
        json_extract(body, if(list_contains(json_keys(body), 'resultSets'), '$.resultSets', '$.resultSet')) AS held
    FROM bodies
)
SELECT * EXCLUDE (body, held), body IS NOT NULL AS is_object,
    CASE json_type(held) WHEN 'ARRAY' THEN json_extract(held, '$[*]') WHEN 'OBJECT' THEN [held] END AS entries
FROM holders
