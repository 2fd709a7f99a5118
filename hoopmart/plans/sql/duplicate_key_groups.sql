SELECT typed.player_id, typed.league_id, typed.team_id, count(*) AS row_count,
    count(DISTINCT (payload_seq, row_no)) AS distinct_rows, count(DISTINCT payload_seq) AS responses,
    min(payload_seq) AS first_payload_seq
FROM extract_careers AS typed JOIN career_rows USING (payload_seq, row_no)
GROUP BY ALL
HAVING count(*) > 1
