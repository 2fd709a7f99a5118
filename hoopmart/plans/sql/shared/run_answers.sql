-- Each run's players with the place of their first valid row, and their newest career payload if there is one.
WITH listed AS (
    SELECT season, run_league, person_id AS request_key, min([payload_seq, row_no]) AS first_listed
    FROM run_rosters
    WHERE valid
    GROUP BY ALL
), newest AS (
    SELECT season, league_id AS run_league, request_key, payload_seq, sound, is_empty, row_count
    FROM wanted_sets
    WHERE endpoint = 'career'
    QUALIFY row_number() OVER (
        PARTITION BY season, league_id, request_key ORDER BY fetched_at DESC, payload_seq DESC
    ) = 1
)
SELECT * FROM listed LEFT JOIN newest USING (season, run_league, request_key)
