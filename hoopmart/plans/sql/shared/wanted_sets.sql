-- One row per landed payload.
SELECT * FROM opened_sets WHERE kind IN ('roster', 'career')
