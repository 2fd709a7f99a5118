-- The cells of sound sets in sound payloads. Under a repeated header the last one counts.
WITH set_rows AS (
    SELECT kind, payload_seq, headers, unnest(row_list) AS cells, generate_subscripts(row_list, 1)::INTEGER AS row_no
    FROM opened_sets
    WHERE sound AND (endpoint, payload_seq) IN (SELECT (kind, payload_seq) FROM opened_sets WHERE sound)
), spread AS (
    SELECT kind, payload_seq, row_no, unnest(headers) AS field, unnest(json_extract(cells, '$[*]')) AS cell,
        generate_subscripts(headers, 1) AS place
    FROM set_rows
)
SELECT kind, payload_seq, row_no, field, arg_max_null(cell, place) AS cell FROM spread GROUP BY ALL
