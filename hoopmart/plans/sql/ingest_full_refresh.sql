SELECT if(count(*) = 1, 'published', 'failed') AS status,
    max(player_count) AS source_player_count, max(player_count) AS loaded_player_count,
    max(team_count) AS loaded_team_count,
    max(fact_count) AS source_career_row_count, max(fact_count) AS loaded_career_row_count,
    max((SELECT count(*) FROM run_answers
        WHERE season = '2022-23' AND run_league = '00' AND coalesce(row_count, 0) = 0)) AS missing_career_count,
    max((SELECT count(*) FROM run_facts
        WHERE season = '2022-23' AND run_league = '00' AND player_id <> request_key)) AS warning_count
FROM run_outcomes
WHERE season = '2022-23' AND league_id = '00' AND verdict = 'published'
