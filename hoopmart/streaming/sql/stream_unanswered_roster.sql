SELECT DISTINCT payload_seq, row_no, person_id AS player_id, fetched_at
FROM valid_roster AS listing
WHERE NOT EXISTS (
    FROM career_rows AS answer
    WHERE request_key = person_id
        AND epoch_us(answer.fetched_at) - epoch_us(listing.fetched_at) BETWEEN 0 AND 86400000000
)
