-- Roster rows put together again from their values.
SELECT payload_seq, row_no, count(code) = 0 AS valid,
    any_value(whole) FILTER (field = 'PERSON_ID') AS person_id,
    any_value(text) FILTER (field = 'DISPLAY_FIRST_LAST') AS display_first_last,
    any_value(text) FILTER (field = 'DISPLAY_LAST_COMMA_FIRST') AS display_last_comma_first,
    any_value(whole) FILTER (field = 'ROSTERSTATUS')::INTEGER AS rosterstatus,
    any_value(whole) FILTER (field = 'FROM_YEAR')::INTEGER AS from_year,
    any_value(whole) FILTER (field = 'TO_YEAR')::INTEGER AS to_year,
    any_value(whole) FILTER (field = 'TEAM_ID') AS team_id,
    any_value(text) FILTER (field = 'TEAM_CITY') AS team_city,
    any_value(text) FILTER (field = 'TEAM_NAME') AS team_name,
    any_value(text) FILTER (field = 'TEAM_ABBREVIATION') AS team_abbreviation,
    any_value(text) FILTER (field = 'GAMES_PLAYED_FLAG') AS games_played_flag
FROM source_values
WHERE kind = 'roster'
GROUP BY ALL
