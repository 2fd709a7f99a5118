WITH stats AS (
    SELECT kind, payload_seq, row_no, player_id, league_id, team_id,
        unnest(['gp', 'pts', 'reb', 'ast']) AS stat, unnest([gp, pts, reb, ast]) AS amount
    FROM response_careers
    WHERE valid
)
SELECT payload_seq, total.row_no, stat, player_id, total.team_id,
    total.amount AS career_value, sum(line.amount)::BIGINT AS season_sum
FROM stats AS total JOIN stats AS line USING (payload_seq, player_id, league_id, stat)
WHERE total.kind = 'career' AND line.kind = 'season' AND total.team_id IN (0, line.team_id)
GROUP BY ALL
HAVING count(line.amount) = count(*) AND sum(line.amount) <> any_value(total.amount)
