-- One row per payload and declared set of its endpoint, with the set's contents and whether they are sound.
WITH found AS (
    SELECT kind, payload_seq, min(set_no)::INTEGER AS set_no, arg_min(entry, set_no) AS entry
    FROM named_sets JOIN declared_sets USING (endpoint)
    WHERE lower(set_name) = wanted_name
    GROUP BY ALL
), contents AS (
    SELECT * EXCLUDE (entry),
        CASE WHEN json_type(entry, '$.headers') = 'ARRAY'
                AND len([t FOR t IN json_type(entry, '$.headers[*]') IF t <> 'VARCHAR']) = 0
            THEN json_extract_string(entry, '$.headers[*]') END AS headers,
        CASE WHEN json_type(entry, '$.rowSet') = 'ARRAY' THEN json_extract(entry, '$.rowSet[*]') END AS row_list
    FROM found
), compared AS (
    SELECT * EXCLUDE (entries), entries IS NOT NULL AS has_sets,
        if(headers IS NULL, NULL, list_sort([h FOR h IN required IF NOT list_contains(headers, h)])) AS missing,
        list_sort(list_distinct([h FOR h IN headers IF NOT list_contains(required || ignored, h)])) AS unknown,
        [if(json_type(r) = 'ARRAY', json_array_length(r), NULL)::INTEGER FOR r IN row_list] AS lengths
    FROM parsed_responses JOIN declared_sets USING (endpoint) LEFT JOIN contents USING (kind, payload_seq)
)
SELECT *,
    coalesce(kind IN ('career', 'call') AND is_empty
        OR len(missing) = 0 AND len([n FOR n IN lengths IF n IS DISTINCT FROM len(headers)]) = 0, false) AS sound,
    if(sound, coalesce(len(row_list), 0), NULL)::INTEGER AS row_count
FROM compared
