-- The valid rows of the roster extract as players.
SELECT payload_seq, row_no, fetched_at, person_id AS player_id,
    coalesce(display_first_last, display_last_comma_first, person_id::VARCHAR) AS display_first_last,
    display_last_comma_first, rosterstatus AS roster_status, from_year, to_year, team_id AS current_team_id,
    games_played_flag, '2022-23' AS source_season
FROM valid_roster
