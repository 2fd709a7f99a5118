-- How often and how well the players now in each city have shot from three-point range.
WITH shooters AS (
    SELECT player_id, sum(fg3m) AS made, sum(fg3a) AS attempted
    FROM career_totals_regular_season
    WHERE team_id = 0 AND fg3m IS NOT NULL AND fg3a IS NOT NULL
    GROUP BY player_id
)
SELECT team_city, count(*) AS shooters, sum(attempted) AS attempted, try_divide(sum(made), sum(attempted)) AS fg3_pct
FROM shooters
JOIN players USING (player_id)
JOIN teams ON team_id = current_team_id
GROUP BY team_city;
