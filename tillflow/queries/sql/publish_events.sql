-- Shipping events as they must read after a trip through their topic.
-- uses: stg_shipping
SELECT 'shipping_events' AS topic, event_id AS msg_key, 9 AS field_count, * EXCLUDE (ingestion_ts)
FROM stg_shipping
