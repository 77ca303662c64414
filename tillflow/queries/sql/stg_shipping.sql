-- The staging model of shipping_events.
-- uses: staged_shipping
SELECT event_id, * EXCLUDE (event_id, ingestion_date) FROM staged_shipping
