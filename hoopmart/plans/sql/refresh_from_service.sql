WITH requests AS (
    SELECT season, league_id, sum(attempts) AS calls,
        list(player_id || ': ' || error ORDER BY player_id) FILTER (error IS NOT NULL) AS career_errors
    FROM fetched_careers GROUP BY ALL
), totals AS (
    SELECT season, asked.league_id, bool_and(valid) AS facts_valid, list(fact.player_id) AS owners,
        list(team_id) AS fact_teams, count(DISTINCT (fact.player_id, fact.league_id, team_id)) AS fact_keys
    FROM fetched_careers AS asked JOIN response_careers AS fact ON kind = 'call' AND payload_seq = answer.attempt_id
    GROUP BY ALL
)
SELECT season, league_id,
    CASE WHEN refusal IS NOT NULL THEN refusal WHEN career_errors IS NOT NULL THEN 'career_fetch'
        WHEN NOT facts_valid THEN 'career_value' WHEN fact_keys < len(owners) THEN 'career_duplicate'
        WHEN NOT list_has_all(ids, owners) THEN 'orphan_fact' ELSE 'published' END AS verdict,
    coalesce(calls, 0)::BIGINT AS career_calls,
    len(coalesce(page_errors, career_errors, [])) AS failed_requests,
    coalesce(page_errors, career_errors, [])[1:5] AS first_errors,
    if(verdict = 'published', len(ids), NULL) AS player_count,
    if(verdict = 'published', list_unique(list_concat(roster_teams, fact_teams)), NULL)::BIGINT AS team_count,
    if(verdict = 'published', coalesce(len(owners), 0), NULL) AS fact_count
FROM fetched_rosters LEFT JOIN requests USING (season, league_id) LEFT JOIN totals USING (season, league_id)
