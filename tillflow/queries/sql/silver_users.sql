-- The last event per user_id in the whole log.
-- uses: users_by_run
SELECT * EXCLUDE (run_no) FROM users_by_run WHERE run_no = 2
