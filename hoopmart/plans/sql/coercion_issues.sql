SELECT kind || '_rows' AS dataset, payload_seq, row_no, field, code, raw AS raw_value
FROM extract_values
WHERE code IS NOT NULL
