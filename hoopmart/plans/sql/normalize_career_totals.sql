SELECT * EXCLUDE (fetched_at) FROM valid_careers
