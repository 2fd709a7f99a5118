SELECT current_team_id,
    row_number() OVER (PARTITION BY current_team_id ORDER BY points DESC, display_first_last, player_id)::INTEGER
        AS place,
    team_label AS current_team, player_id, display_first_last, points
FROM labelled_players JOIN (SELECT player_id, max(pts) AS points FROM facts GROUP BY ALL) USING (player_id)
WHERE points IS NOT NULL AND current_team_id IS NOT NULL
QUALIFY place <= 3
