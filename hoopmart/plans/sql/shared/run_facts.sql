-- The career rows that a strict load of each run would use.
SELECT * FROM run_careers WHERE payload_seq IN (SELECT payload_seq FROM run_answers)
