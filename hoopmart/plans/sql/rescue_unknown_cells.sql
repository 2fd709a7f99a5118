SELECT endpoint, payload_seq, row_no, field AS header, json_extract_string(cell, '$') AS cell_text
FROM response_cells JOIN wanted_sets USING (kind, payload_seq)
WHERE list_contains(unknown, field)
