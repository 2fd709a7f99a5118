SELECT endpoint, lower(set_name) AS set_name, count(*) AS set_count, count(DISTINCT payload_seq) AS payloads,
    sum(size)::BIGINT AS row_count, max(size)::BIGINT AS max_rows
FROM (SELECT *, coalesce(json_array_length(entry, '$.rowSet'), 0) AS size FROM named_sets)
WHERE endpoint IN ('roster', 'career')
GROUP BY ALL
