-- The rows that each run writes to the standing dim_users, from all that the clean table then holds.
-- uses: users_written
WITH held AS (
    SELECT * FROM users_written
    UNION ALL
    SELECT * REPLACE (2 AS run_no) FROM users_written
    WHERE user_id NOT IN (SELECT user_id FROM users_written WHERE run_no = 2)
)
SELECT * EXCLUDE (event_timestamp) FROM held
