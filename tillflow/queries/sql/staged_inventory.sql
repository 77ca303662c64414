-- The readable events of inventory_events, typed.
-- uses: readable_events
SELECT event_timestamp, ingestion_ts, event_id, ingestion_date,
       v['product_id'] AS product_id,
       v['warehouse_id'] AS warehouse_id,
       v['stock_level']::INTEGER AS stock_level,
       v['reorder_level']::INTEGER AS reorder_level
FROM readable_events
WHERE topic_name = 'inventory_events'
