-- The verdict of a strict load on each run, and the sizes of its tables if it is published.
WITH runs AS (
    SELECT season, league_id AS run_league, bool_and(sound) AS roster_sound
    FROM wanted_sets WHERE endpoint = 'roster' GROUP BY ALL
), roster AS (
    SELECT season, run_league, bool_and(valid) AS roster_valid, list(person_id) AS ids, list(team_id) AS roster_teams
    FROM run_rosters GROUP BY ALL
), answers AS (
    SELECT season, run_league, bool_and(sound) AS answers_sound FROM run_answers GROUP BY ALL
), careers AS (
    SELECT season, run_league, bool_and(valid) AS facts_valid, list(player_id) AS owners, list(team_id) AS fact_teams,
        count(DISTINCT (player_id, league_id, team_id)) AS fact_keys
    FROM run_facts GROUP BY ALL
)
SELECT season, run_league AS league_id,
    CASE WHEN NOT roster_sound THEN 'roster_shape'
        WHEN NOT roster_valid THEN 'roster_value'
        WHEN list_unique(ids) < len(ids) THEN 'roster_duplicate'
        WHEN ids IS NULL THEN 'roster_empty'
        WHEN NOT answers_sound THEN 'career_shape'
        WHEN NOT facts_valid THEN 'career_value'
        WHEN fact_keys < len(owners) THEN 'career_duplicate'
        WHEN NOT list_has_all(ids, owners) THEN 'orphan_fact'
        ELSE 'published' END AS verdict,
    if(verdict = 'published', len(ids), NULL) AS player_count,
    if(verdict = 'published', list_unique(list_concat(roster_teams, fact_teams)), NULL)::BIGINT AS team_count,
    if(verdict = 'published', coalesce(len(owners), 0), NULL) AS fact_count
FROM runs
LEFT JOIN roster USING (season, run_league)
LEFT JOIN answers USING (season, run_league)
LEFT JOIN careers USING (season, run_league)
