SELECT payload_seq, row_no, request_key, player_id,
    format('career endpoint for player_id={} returned PLAYER_ID={}', request_key, player_id) AS warning
FROM valid_careers
WHERE player_id <> request_key
