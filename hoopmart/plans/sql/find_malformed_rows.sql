WITH entries AS (
    SELECT endpoint, payload_seq, generate_subscripts(lengths, 1)::INTEGER AS row_no, unnest(lengths) AS cell_count,
        len(headers)::INTEGER AS header_count
    FROM wanted_sets
    WHERE missing = []
)
SELECT endpoint, payload_seq, row_no, if(cell_count IS NULL, 'not_a_list', 'wrong_length') AS code,
    cell_count, header_count
FROM entries
WHERE cell_count IS DISTINCT FROM header_count
