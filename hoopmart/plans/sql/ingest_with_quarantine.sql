WITH roster AS (
    SELECT season, run_league, person_id, team_id,
        CASE WHEN NOT valid THEN 'invalid'
            WHEN row_number() OVER (PARTITION BY season, run_league, valid, person_id ORDER BY payload_seq, row_no) > 1
                THEN 'duplicate'
            ELSE 'player' END AS fate
    FROM run_rosters
), loaded AS (
    SELECT (season, run_league, person_id) FROM roster WHERE fate = 'player'
), answers AS (
    SELECT arg_max(payload_seq, (fetched_at, payload_seq))
    FROM wanted_sets
    WHERE endpoint = 'career' AND sound AND (season, league_id, request_key) IN (FROM loaded)
    GROUP BY season, league_id, request_key
), fates AS (
    SELECT season, run_league, team_id, fate FROM roster
    UNION ALL
    SELECT season, run_league, team_id,
        CASE WHEN NOT valid THEN 'invalid'
            WHEN (season, run_league, player_id) NOT IN (FROM loaded) THEN 'orphan'
            WHEN row_number() OVER (
                PARTITION BY season, run_league, valid, player_id, league_id, team_id ORDER BY payload_seq, row_no
            ) > 1 THEN 'duplicate'
            ELSE 'fact' END
    FROM run_careers
    WHERE payload_seq IN (FROM answers)
    UNION ALL
    SELECT season, league_id, NULL, if(sound, 'sound', 'unsound') FROM wanted_sets
)
SELECT season, run_league AS league_id,
    count(*) FILTER (fate = 'player') AS player_count,
    count(DISTINCT team_id) FILTER (fate IN ('player', 'fact')) AS team_count,
    count(*) FILTER (fate = 'fact') AS fact_count,
    count(*) FILTER (fate = 'unsound') AS unsound_payloads,
    count(*) FILTER (fate = 'invalid') AS invalid_rows,
    count(*) FILTER (fate = 'orphan') AS orphan_rows,
    count(*) FILTER (fate = 'duplicate') AS duplicate_rows
FROM fates
GROUP BY ALL
