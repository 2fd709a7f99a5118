-- The rows of the recorded roster replies.
SELECT payload_seq, row_no, count(code) = 0 AS valid,
    any_value(whole) FILTER (field = 'PERSON_ID') AS person_id, any_value(whole) FILTER (field = 'TEAM_ID') AS team_id
FROM response_values
WHERE kind = 'page'
GROUP BY ALL
