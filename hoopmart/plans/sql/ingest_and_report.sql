WITH roster AS (
    SELECT season, run_league, person_id AS player_id,
        CASE WHEN team_id = 0 THEN 'UNKNOWN_OR_UNASSIGNED'
            WHEN team_id IS NOT NULL THEN ifnull(
                arg_min(team_abbreviation, (payload_seq, row_no)) OVER (PARTITION BY team_id), team_id::VARCHAR)
        END AS current_team
    FROM run_rosters
    WHERE season = '2022-23' AND run_league = '00'
        AND (season, run_league) IN (SELECT (season, league_id) FROM run_outcomes WHERE verdict = 'published')
)
SELECT current_team, count(*) AS player_count,
    count(row_no) AS players_with_career_totals, count(*) FILTER (row_no IS NULL) AS players_without_career_totals,
    sum(pts)::BIGINT AS career_points, sum(reb)::BIGINT AS career_rebounds, sum(ast)::BIGINT AS career_assists
FROM roster LEFT JOIN run_facts USING (season, run_league, player_id)
GROUP BY ALL
