WITH compared AS (
    SELECT player_id, league_id, team_id, unnest(['fg_pct', 'fg3_pct', 'ft_pct', 'reb']) AS stat,
        unnest([fg_pct, fg3_pct, ft_pct, reb]) AS stored_value,
        unnest([fgm / nullif(fga, 0), fg3m / nullif(fg3a, 0), ftm / nullif(fta, 0), oreb::BIGINT + dreb])
            AS expected_value
    FROM facts
)
SELECT * FROM compared
WHERE expected_value IS NOT NULL AND (NOT isfinite(stored_value) OR abs(stored_value - expected_value) > 0.001)
