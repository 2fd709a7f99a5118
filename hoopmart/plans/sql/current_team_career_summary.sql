SELECT summary_label AS current_team, count(*) AS player_count,
    count(has_fact) AS players_with_career_totals, count(*) FILTER (has_fact IS NULL) AS players_without_career_totals,
    sum(pts)::BIGINT AS career_points, sum(reb)::BIGINT AS career_rebounds, sum(ast)::BIGINT AS career_assists
FROM labelled_players LEFT JOIN (SELECT *, true AS has_fact FROM facts) USING (player_id)
GROUP BY ALL
