WITH kinds AS (
    SELECT player_id, league_id, team_id = 0 AS all_teams, count(*) AS n, sum(pts)::BIGINT AS points
    FROM facts GROUP BY ALL
)
SELECT player_id, league_id, whole.n AS aggregate_rows, split.n AS team_rows,
    whole.points AS aggregate_points, split.points AS team_points, (whole.points = split.points) IS TRUE AS agree
FROM kinds AS whole JOIN kinds AS split USING (player_id, league_id)
WHERE whole.all_teams AND NOT split.all_teams
