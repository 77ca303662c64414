-- The staging model of product_catalog_events.
-- uses: staged_products
SELECT event_id, * EXCLUDE (event_id, ingestion_date) FROM staged_products
