-- The current orders that ingestion changes. An order event that a message of another topic
-- overwrites is read from the fields which that topic declares.
-- uses: ingested_log, document_values, silver_orders
WITH latest AS (
    SELECT v['order_id'] AS order_id, v['user_id'] AS user_id, v['product_id'] AS product_id,
           coalesce(v['quantity'], '1')::INTEGER AS quantity,
           coalesce(v['unit_price'], '0')::DECIMAL(12, 2) AS unit_price,
           coalesce(v['total_amount'], '0')::DECIMAL(12, 2) AS total_amount, coalesce(v['currency'], 'USD') AS currency,
           coalesce(v['order_status'], 'PLACED') AS order_status, event_timestamp AS order_timestamp
    FROM ingested_log JOIN document_values USING (doc)
    WHERE topic_name = 'orders_events' AND bad_fields IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY event_timestamp DESC, ingestion_ts DESC, event_id DESC, ingestion_date DESC
    ) = 1
)
SELECT order_id,
       CASE WHEN earlier.order_id IS NULL THEN 'insert' WHEN latest.order_id IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       earlier.order_status AS previous_status, latest.* EXCLUDE (order_id)
FROM silver_orders AS earlier FULL JOIN latest USING (order_id)
WHERE order_id IS NOT NULL AND earlier IS DISTINCT FROM latest
