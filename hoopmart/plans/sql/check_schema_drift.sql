SELECT endpoint, payload_seq, 'bad_headers' AS code, NULL AS header, 'error' AS severity
FROM wanted_sets WHERE set_no IS NOT NULL AND headers IS NULL
UNION ALL SELECT endpoint, payload_seq, 'missing_header', unnest(missing), 'error' FROM wanted_sets
UNION ALL SELECT endpoint, payload_seq, 'unknown_header', unnest(unknown), 'warning' FROM wanted_sets WHERE missing = []
UNION ALL SELECT endpoint, payload_seq, 'bad_rowset', NULL, 'error'
FROM wanted_sets WHERE missing = [] AND row_list IS NULL
