-- Every set that has a string as its name.
WITH entries AS (
    SELECT endpoint, payload_seq, unnest(entries) AS entry, generate_subscripts(entries, 1) AS set_no
    FROM parsed_responses
), labelled AS (
    SELECT *, json_extract(entry, if(list_contains(json_keys(entry), 'name'), '$.name', '$.Name')) AS label FROM entries
)
SELECT * EXCLUDE (label), json_extract_string(label, '$') AS set_name FROM labelled WHERE json_type(label) = 'VARCHAR'
