-- The staging model of payments_events.
-- uses: staged_payments
SELECT event_id, * EXCLUDE (event_id, ingestion_date) FROM staged_payments
