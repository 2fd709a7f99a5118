SELECT season, league_id, player_id,
    CASE WHEN error IS NOT NULL THEN 'failed' WHEN answer.row_count = 0 THEN 'no_rows' ELSE 'fetched' END AS outcome,
    error, attempts, retry_errors, answer.http_status AS http_status,
    if(error IS NULL, answer.payload, NULL) AS payload, if(error IS NULL, answer.row_count, NULL) AS row_count
FROM fetched_careers
UNION ALL BY NAME
SELECT season, league_id, refusal AS outcome, page_error AS error FROM fetched_rosters WHERE refusal IS NOT NULL
