SELECT from_year, count(*) AS player_count, count(*) FILTER (roster_status = 1) AS active_players,
    count(fact_rows) AS players_with_totals, median(points::DOUBLE) AS median_points, max(points) AS max_points
FROM players
LEFT JOIN (SELECT player_id, max(pts) AS points, count(*) AS fact_rows FROM facts GROUP BY ALL) USING (player_id)
GROUP BY ALL
