WITH cells AS (
    SELECT field, coalesce(raw, '') = '' AS is_empty, if(reading = 'double', NULL, whole) AS exact,
        if(reading = 'double', fraction, whole::DOUBLE) AS number
    FROM extract_values JOIN career_rows USING (payload_seq, row_no)
    WHERE kind = 'career'
)
SELECT lower(field) AS column_name,
    count(*) FILTER (is_empty) AS empty_cells,
    count(*) FILTER (NOT is_empty AND number IS NULL) AS unreadable_cells,
    count(number) AS readable_cells,
    count(DISTINCT (exact, number)) FILTER (isfinite(number)) AS distinct_values,
    min(number) FILTER (isfinite(number)) AS least_value,
    max(number) FILTER (isfinite(number)) AS greatest_value
FROM (SELECT unnest(required) AS field FROM declared_sets WHERE kind = 'career') LEFT JOIN cells USING (field)
WHERE field <> 'LEAGUE_ID'
GROUP BY field
