SELECT * EXCLUDE (payload_seq, row_no, fetched_at)
FROM extracted_players
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY fetched_at DESC, payload_seq DESC, row_no DESC) = 1
