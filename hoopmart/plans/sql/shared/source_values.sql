-- The value of each cell, and the code of its fault if it has one.
WITH cleaned AS (
    SELECT *,
        CASE WHEN field IN ('PERSON_ID', 'PLAYER_ID', 'TEAM_ID') THEN 'id'
            WHEN field = 'MIN' OR field LIKE '%PCT' THEN 'double'
            WHEN regexp_matches(field, '^(DISPLAY|TEAM|GAMES|LEAGUE|SEASON)_') THEN 'text'
            ELSE 'int' END AS reading,
        nullif(regexp_replace(raw, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '') AS clean,
        regexp_full_match(clean, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AS is_decimal
    FROM source_texts
), valued AS (
    SELECT *,
        if(field = 'LEAGUE_ID' AND regexp_full_match(clean, '[0-9]'), '0' || clean, clean) AS text,
        CASE WHEN regexp_full_match(clean, '(?i)[+-]?nan') THEN 'nan'::DOUBLE
            WHEN is_decimal OR regexp_full_match(clean, '(?i)[+-]?inf(inity)?') THEN try_cast(clean AS DOUBLE)
        END AS fraction,
        CASE WHEN regexp_full_match(clean, '[+-]?[0-9]+') THEN try_cast(clean AS BIGINT)
            WHEN is_decimal THEN try_cast(trunc(fraction) AS BIGINT) END AS cut,
        if(reading = 'id', cut, try_cast(cut AS INTEGER)) AS whole
    FROM cleaned
)
SELECT kind, payload_seq, row_no, field, raw, reading, text, fraction, whole,
    CASE WHEN if(reading = 'text', text IS NULL, coalesce(raw, '') = '')
            THEN if(field IN ('PERSON_ID', 'PLAYER_ID', 'LEAGUE_ID')
                OR field = 'TEAM_ID' AND kind NOT IN ('roster', 'page'), 'required', NULL)
        WHEN reading = 'double' AND fraction IS NULL THEN 'not_a_number'
        WHEN reading IN ('id', 'int') AND whole IS NULL THEN if(is_decimal, 'out_of_range', 'not_a_number')
    END AS code
FROM valued
