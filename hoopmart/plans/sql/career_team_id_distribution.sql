SELECT team_id, ifnull(any_value(team_abbreviation), 'UNKNOWN') AS team_abbreviation, count(*) AS career_total_rows,
    sum(gp)::BIGINT AS career_games_played, sum(pts)::BIGINT AS career_points
FROM facts LEFT JOIN teams USING (team_id)
GROUP BY team_id
