WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY fetched_at, payload_seq, row_no) AS turn,
        turn - row_number() OVER (PARTITION BY person_id, team_id ORDER BY fetched_at, payload_seq, row_no) AS island
    FROM (SELECT DISTINCT * FROM valid_roster)
)
SELECT person_id AS player_id, row_number() OVER spells::INTEGER AS spell_no, team_id,
    min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER spells AS valid_to, count(*) AS listings
FROM numbered
GROUP BY person_id, team_id, island
WINDOW spells AS (PARTITION BY person_id ORDER BY min(turn))
