-- Games played, by the number of seasons that a career has lasted.
WITH careers AS (
    SELECT player_id, max(gp) AS games FROM career_totals_regular_season GROUP BY player_id
)
SELECT bigint(to_year) - from_year + 1 AS seasons, count(*) AS players, avg(games) AS mean_games
FROM players
LEFT JOIN careers USING (player_id)
WHERE to_year >= from_year
GROUP BY seasons;
