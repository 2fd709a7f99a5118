-- Each player's latest request, by its first decisive call if it has one.
SELECT judged_calls.request_key, decision, if(decision IS NULL, NULL, http_status) AS http_status,
    if(decision = 'ok', row_count, NULL) AS row_count
FROM judged_calls JOIN opened_sets ON kind = 'call' AND payload_seq = attempt_id
QUALIFY row_number() OVER (PARTITION BY judged_calls.request_key ORDER BY request_id DESC, decision IS NULL, turn) = 1
