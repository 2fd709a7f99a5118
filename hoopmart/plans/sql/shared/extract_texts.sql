-- The cells of both extracts. A row that was delivered twice counts once.
SELECT 'roster' AS kind, payload_seq, row_no, upper(field) AS field, raw
FROM (SELECT DISTINCT * EXCLUDE (fetched_at) FROM roster_rows)
UNPIVOT INCLUDE NULLS (raw FOR field IN (COLUMNS(* EXCLUDE (payload_seq, row_no))))
UNION ALL
SELECT 'career', payload_seq, row_no, upper(field), raw
FROM (SELECT DISTINCT * EXCLUDE (fetched_at, request_key) FROM career_rows)
UNPIVOT INCLUDE NULLS (raw FOR field IN (COLUMNS(* EXCLUDE (payload_seq, row_no))))
