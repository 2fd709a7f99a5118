-- The cells under required headers, as the text that an extract would hold.
SELECT kind, payload_seq, row_no, field,
    CASE cell::VARCHAR WHEN 'true' THEN '1' WHEN 'false' THEN '0' ELSE json_extract_string(cell, '$') END AS raw
FROM response_cells JOIN declared_sets USING (kind)
WHERE list_contains(required, field)
