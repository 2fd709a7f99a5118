SELECT * EXCLUDE (fetched_at) FROM extracted_players
