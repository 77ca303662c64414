-- Current users, and placeholders for the ids that only orders name.
-- uses: silver_users, silver_orders
SELECT * EXCLUDE (event_timestamp) FROM silver_users
UNION ALL
SELECT user_id, concat(user_id, '@unknown.local'), user_id, NULL, NULL, NULL, true
FROM (SELECT user_id FROM silver_orders EXCEPT SELECT user_id FROM silver_users)
