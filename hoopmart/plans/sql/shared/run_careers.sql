-- The rows of sound career payloads, valid or not, with their run.
SELECT season, landed.league_id AS run_league, request_key, typed.* EXCLUDE (kind, season_id)
FROM response_careers AS typed JOIN career_payloads AS landed USING (payload_seq)
WHERE kind = 'career'
