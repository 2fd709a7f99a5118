-- How the request for each recorded roster page, and for each player's career, ends within three replies.
WITH calls AS (
    SELECT DISTINCT 'page' AS kind, page_id AS id, * FROM roster_attempts
    UNION ALL BY NAME
    SELECT DISTINCT 'call' AS kind, request_key AS id, * FROM fetch_attempts
    QUALIFY request_id = max(request_id) OVER (PARTITION BY request_key)
), replies AS (
    SELECT calls.*, row_count,
        CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status BETWEEN 400 AND 599 THEN 'http_' || http_status
            WHEN NOT is_object THEN 'bad_body' WHEN NOT sound THEN 'bad_shape' ELSE 'none' END AS error
    FROM calls JOIN opened_sets ON opened_sets.kind = calls.kind AND payload_seq = attempt_id
), requests AS (
    SELECT kind, season, league_id, id,
        list(error ORDER BY attempt_id) || ['no_response', 'no_response'] AS errors,
        list(struct_pack(attempt_id, http_status, payload, row_count) ORDER BY attempt_id) AS answers
    FROM replies
    GROUP BY ALL
)
SELECT * EXCLUDE (errors, answers),
    least(list_position([regexp_full_match(e, 'no_response|bad_body|http_(429|50[0234])') FOR e IN errors], false), 3)
        AS attempts,
    nullif(errors[attempts], 'none') AS error, errors[1:attempts - 1] AS retry_errors, answers[attempts] AS answer
FROM requests
