-- The rows that each run writes to users_clean.
-- uses: users_by_run
SELECT * REPLACE (coalesce(email, 'unknown@example.com') AS email, coalesce(full_name, 'Unknown User') AS full_name)
FROM users_by_run
WHERE user_id IS NOT NULL
