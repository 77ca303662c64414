-- The staging model of users_events.
-- uses: staged_users
SELECT event_id, * EXCLUDE (event_id, ingestion_date) FROM staged_users
