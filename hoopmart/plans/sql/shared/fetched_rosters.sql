-- Each recorded run with the reason why its roster is refused, if it is, its failed pages and its players.
WITH pages AS (
    SELECT season, league_id, arg_min(error, id) AS page_error,
        list(id || ': ' || error ORDER BY id) FILTER (error IS NOT NULL) AS page_errors
    FROM replayed_requests WHERE kind = 'page' GROUP BY ALL
), listed AS (
    SELECT season, league_id, bool_and(valid) AS all_valid, list(person_id) AS ids, list(team_id) AS roster_teams
    FROM replayed_requests JOIN response_pages ON payload_seq = answer.attempt_id
    WHERE kind = 'page'
    GROUP BY ALL
)
SELECT *,
    CASE WHEN page_error IS NOT NULL THEN 'roster_fetch' WHEN NOT all_valid THEN 'roster_value'
        WHEN list_unique(ids) < len(ids) THEN 'roster_duplicate' WHEN ids IS NULL THEN 'roster_empty' END AS refusal
FROM pages LEFT JOIN listed USING (season, league_id)
