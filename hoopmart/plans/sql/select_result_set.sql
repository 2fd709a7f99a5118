WITH names AS (SELECT endpoint, payload_seq, list(set_name ORDER BY set_no) AS names FROM named_sets GROUP BY ALL)
SELECT endpoint, payload_seq,
    CASE WHEN NOT is_object THEN 'not_object'
        WHEN is_empty AND endpoint = 'career' THEN 'empty'
        WHEN NOT has_sets THEN 'no_sets'
        WHEN set_no IS NOT NULL THEN 'found'
        ELSE 'not_found' END AS outcome,
    set_no, if(outcome = 'not_found', coalesce(names.names, []), NULL) AS available
FROM wanted_sets LEFT JOIN names USING (endpoint, payload_seq)
