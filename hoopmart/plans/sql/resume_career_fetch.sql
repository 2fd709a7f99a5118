SELECT season, run_league AS league_id, request_key AS player_id,
    CASE WHEN sound THEN 'kept' WHEN again.row_count IS NOT NULL THEN 'refetched' ELSE 'failed' END AS action,
    coalesce(run_answers.row_count, again.row_count) AS row_count
FROM run_answers LEFT JOIN latest_requests AS again USING (request_key)
