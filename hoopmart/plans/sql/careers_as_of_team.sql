WITH listings AS (
    SELECT person_id, fetched_at AS listed_at, last(team_id ORDER BY payload_seq, row_no) AS listed_team_id
    FROM valid_roster GROUP BY ALL
)
SELECT DISTINCT payload_seq, row_no, player_id, fetched_at, pts, listed_team_id, listed_at
FROM valid_careers ASOF LEFT JOIN listings ON player_id = person_id AND fetched_at >= listed_at
