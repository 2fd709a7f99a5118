-- The valid rows of the roster extract, repeats included.
SELECT typed.* EXCLUDE (valid), delivered.fetched_at
FROM extract_roster AS typed JOIN roster_rows AS delivered USING (payload_seq, row_no)
WHERE valid
