WITH kept AS (
    SELECT *, row_number() OVER (ORDER BY payload_seq, row_no)::INTEGER AS place
    FROM run_rosters WHERE season = '2022-23' AND run_league = '00'
    QUALIFY place <= 5
), answers AS (
    SELECT * FROM run_answers
    WHERE (season, run_league, request_key) IN (SELECT (season, run_league, person_id) FROM kept)
), careers AS (
    SELECT * FROM run_careers WHERE payload_seq IN (SELECT payload_seq FROM answers)
), faults AS (
    SELECT 1 FROM wanted_sets WHERE endpoint = 'roster' AND season = '2022-23' AND league_id = '00' AND NOT sound
    UNION ALL SELECT 1 FROM kept GROUP BY person_id HAVING count(*) > 1 OR NOT bool_and(valid)
    UNION ALL SELECT 1 FROM answers WHERE NOT sound
    UNION ALL SELECT 1 FROM careers GROUP BY player_id, league_id, team_id HAVING count(*) > 1 OR NOT bool_and(valid)
    UNION ALL SELECT 1 FROM careers ANTI JOIN kept ON player_id = person_id
)
SELECT place, person_id AS player_id, display_name AS display_first_last, team_id AS current_team_id,
    (SELECT arg_min(team_abbreviation, place) FROM kept AS mate WHERE mate.team_id = kept.team_id) AS team_abbreviation,
    (SELECT count(*) FROM careers WHERE careers.player_id = person_id) AS fact_rows
FROM kept
WHERE NOT EXISTS (FROM faults)
