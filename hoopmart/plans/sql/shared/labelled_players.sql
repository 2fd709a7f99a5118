-- Players with their current team and the two ways in which reports label it.
SELECT players.*, team_city, team_name,
    ifnull(team_abbreviation, current_team_id::VARCHAR) AS team_label,
    if(current_team_id = 0, 'UNKNOWN_OR_UNASSIGNED', team_label) AS summary_label
FROM players LEFT JOIN teams ON team_id = current_team_id
