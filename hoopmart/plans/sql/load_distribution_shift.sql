WITH sides AS (
    SELECT false AS is_new, * FROM facts
    UNION ALL SELECT true, * EXCLUDE (fetched_at, payload_seq) FROM newest_careers
    UNION ALL BY NAME SELECT true AS is_new
), shares AS (
    SELECT stat,
        count(x) FILTER (NOT is_new) OVER whole AS stored_count, count(x) FILTER (is_new) OVER whole AS new_count,
        count(x) FILTER (NOT is_new) OVER (whole ORDER BY x) / nullif(stored_count, 0)
            - count(x) FILTER (is_new) OVER (whole ORDER BY x) / nullif(new_count, 0) AS gap
    FROM (SELECT * EXCLUDE (player_id, league_id, team_id, min, fg_pct, fg3_pct, ft_pct) FROM sides)
    UNPIVOT INCLUDE NULLS (x FOR stat IN (COLUMNS(* EXCLUDE (is_new))))
    WINDOW whole AS (PARTITION BY stat)
)
SELECT stat, stored_count, new_count, max(abs(gap)) AS shift FROM shares GROUP BY ALL
