SELECT player_id, league_id, team_id,
    pts / gp AS points_per_game, reb / gp AS rebounds_per_game, ast / gp AS assists_per_game,
    rank() OVER (PARTITION BY league_id ORDER BY pts / gp DESC) AS scoring_rank,
    scoring_rank / count(*) OVER (PARTITION BY league_id) AS top_share
FROM facts
WHERE gp > 0 AND pts IS NOT NULL
