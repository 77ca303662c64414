-- The first event of each order.
-- uses: staged_orders
SELECT * FROM staged_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_timestamp, ingestion_ts, event_id, ingestion_date) = 1
