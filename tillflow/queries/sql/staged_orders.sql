-- The readable events of orders_events, typed.
-- uses: readable_events
SELECT event_timestamp, ingestion_ts, event_id, ingestion_date,
       v['order_id'] AS order_id,
       v['user_id'] AS user_id,
       v['product_id'] AS product_id,
       coalesce(v['quantity'], '1')::INTEGER AS quantity,
       coalesce(v['unit_price'], '0')::DECIMAL(12, 2) AS unit_price,
       coalesce(v['total_amount'], '0')::DECIMAL(12, 2) AS total_amount,
       coalesce(v['currency'], 'USD') AS currency,
       coalesce(v['order_status'], 'PLACED') AS order_status
FROM readable_events
WHERE topic_name = 'orders_events'
