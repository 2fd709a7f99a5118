-- The rows of sound roster payloads, valid or not, with their run.
SELECT season, league_id AS run_league, typed.*,
    coalesce(display_first_last, display_last_comma_first, person_id::VARCHAR) AS display_name
FROM response_roster AS typed JOIN roster_payloads USING (payload_seq)
