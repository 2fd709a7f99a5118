SELECT payload_seq, row_no, run_league AS league_id, person_id AS player_id, display_name AS display_first_last,
    display_last_comma_first, rosterstatus AS roster_status, from_year, to_year, team_id AS current_team_id,
    games_played_flag, season AS source_season
FROM run_rosters
WHERE valid
