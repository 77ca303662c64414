-- The staging model of orders_events.
-- uses: staged_orders
SELECT event_id, * EXCLUDE (event_id, ingestion_date) FROM staged_orders
