SELECT payload_seq, row_no, * EXCLUDE (payload_seq, row_no, season, run_league, valid) FROM run_careers WHERE valid
