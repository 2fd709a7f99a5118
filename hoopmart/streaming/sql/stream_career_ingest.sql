SELECT season, league_id, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day,
    count(DISTINCT payload_seq) AS payloads,
    count(*) FILTER (NOT sound) AS unsound_payloads, count(*) FILTER (row_count = 0) AS empty_payloads,
    count(*) FILTER (valid) AS valid_rows, count(*) FILTER (NOT valid) AS invalid_rows,
    sum(pts) FILTER (valid)::BIGINT AS points
FROM wanted_sets LEFT JOIN (SELECT payload_seq, valid, pts FROM run_careers) USING (payload_seq)
WHERE endpoint = 'career'
GROUP BY ALL
