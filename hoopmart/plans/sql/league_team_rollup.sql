SELECT ['league_team', 'league', 'team', 'all'][grouping(league_id, current_team_id) + 1] AS grain,
    league_id, current_team_id, count(*) AS fact_rows, count(DISTINCT player_id) AS player_count,
    sum(gp)::BIGINT AS games, sum(pts)::BIGINT AS points,
    sum(fgm) FILTER (fga IS NOT NULL) / nullif(sum(fga) FILTER (fgm IS NOT NULL), 0) AS fg_pct
FROM facts JOIN players USING (player_id)
GROUP BY CUBE (league_id, current_team_id)
HAVING count(*) > 0
