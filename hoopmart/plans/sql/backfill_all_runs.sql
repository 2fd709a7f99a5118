SELECT * FROM run_outcomes
