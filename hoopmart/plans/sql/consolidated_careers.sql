WITH counted AS (
    SELECT player_id, league_id, team_id, max(gp) AS gp, max(pts) AS pts, max(reb) AS reb, max(ast) AS ast,
        count(nullif(team_id, 0)) OVER career AS teams
    FROM facts
    WHERE player_id || league_id || team_id IS NOT NULL
    GROUP BY player_id, league_id, team_id
    WINDOW career AS (PARTITION BY player_id, league_id)
    QUALIFY rank() OVER (career ORDER BY team_id <> 0) = 1
)
SELECT player_id, league_id, if(team_id = 0, 'all_teams_row', 'summed_teams') AS basis, teams,
    sum(gp)::BIGINT AS gp, sum(pts)::BIGINT AS pts, sum(reb)::BIGINT AS reb, sum(ast)::BIGINT AS ast
FROM counted
GROUP BY ALL
