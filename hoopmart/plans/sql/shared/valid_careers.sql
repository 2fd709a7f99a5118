-- The valid rows of the career extract, repeats included.
SELECT payload_seq, row_no, delivered.request_key, delivered.fetched_at,
    typed.* EXCLUDE (kind, payload_seq, row_no, valid, season_id)
FROM extract_careers AS typed JOIN career_rows AS delivered USING (payload_seq, row_no)
WHERE valid
