-- The career request of each player on an accepted roster. One without a recording meets silence.
SELECT listed.*, if(id IS NULL, 'no_response', error) AS error, coalesce(attempts, 3)::INTEGER AS attempts,
    coalesce(retry_errors, ['no_response', 'no_response']) AS retry_errors, answer
FROM (SELECT season, league_id, unnest(ids) AS player_id FROM fetched_rosters WHERE refusal IS NULL) AS listed
LEFT JOIN replayed_requests ON kind = 'call' AND id = player_id
