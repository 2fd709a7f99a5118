-- The teams of the roster extract, each attribute from the first row that has it.
SELECT team_id,
    arg_min(team_abbreviation, (payload_seq, row_no)) AS team_abbreviation,
    arg_min(team_city, (payload_seq, row_no)) AS team_city,
    arg_min(team_name, (payload_seq, row_no)) AS team_name
FROM valid_roster
WHERE team_id IS NOT NULL
GROUP BY ALL
