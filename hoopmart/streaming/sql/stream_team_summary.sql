SELECT summary_label AS current_team, count(*) AS fact_rows,
    sum(pts)::BIGINT AS career_points, sum(reb)::BIGINT AS career_rebounds, sum(ast)::BIGINT AS career_assists
FROM newest_careers JOIN labelled_players USING (player_id)
GROUP BY ALL
