-- The readable events of product_catalog_events, typed.
-- uses: readable_events
SELECT event_timestamp, ingestion_ts, event_id, ingestion_date,
       v['product_id'] AS product_id,
       v['sku'] AS sku,
       v['product_name'] AS product_name,
       v['category'] AS category,
       coalesce(v['unit_price'], '0')::DECIMAL(12, 2) AS unit_price,
       coalesce(v['is_active'], 'true')::BOOLEAN AS is_active
FROM readable_events
WHERE topic_name = 'product_catalog_events'
