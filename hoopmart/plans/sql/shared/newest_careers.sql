SELECT * EXCLUDE (payload_seq, row_no, request_key, fetched_at), fetched_at, payload_seq
FROM valid_careers
QUALIFY row_number() OVER (
    PARTITION BY player_id, league_id, team_id ORDER BY fetched_at DESC, payload_seq DESC, row_no DESC
) = 1
