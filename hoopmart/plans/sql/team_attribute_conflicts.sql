WITH variants AS (
    SELECT team_id, attribute, variant, count(*) AS row_count, min([payload_seq, row_no]) AS first_seen
    FROM (SELECT DISTINCT * FROM valid_roster WHERE team_id IS NOT NULL)
    UNPIVOT (variant FOR attribute IN (team_abbreviation, team_city, team_name))
    GROUP BY ALL
)
SELECT * EXCLUDE (first_seen), row_number() OVER (rivals ORDER BY first_seen) = 1 AS chosen
FROM variants
WINDOW rivals AS (PARTITION BY team_id, attribute)
QUALIFY count(*) OVER rivals > 1
