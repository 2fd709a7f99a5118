SELECT season, run_league AS league_id, request_key AS player_id,
    count(row_no)::INTEGER AS season_lines, max(season_id) AS latest_season
FROM run_answers
LEFT JOIN (SELECT payload_seq, row_no, season_id FROM response_careers WHERE kind = 'season' AND valid)
    USING (payload_seq)
WHERE row_count > 0
GROUP BY ALL
HAVING count(*) FILTER (season_id = season) = 0
