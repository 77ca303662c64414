-- The low-stock alerts without their ids, whose values are open.
-- uses: alertable_messages
SELECT event_id, arg_min(texts['product_id'], arrival_no) AS product_id, arg_min(texts['sku'], arrival_no) AS sku,
       arg_max(level, arrival_no) AS stock_level, 15 AS threshold,
       first(texts['warehouse_id'] ORDER BY arrival_no) AS warehouse_id,
       arg_min('Low stock detected for ' || texts['product_id'] || ': ' || level, arrival_no) AS alert_message,
       arg_min(event_timestamp, arrival_no) AS event_timestamp, min(arrival_ts) AS created_at,
       max(arrival_ts) AS updated_at
FROM (
    SELECT *, CASE coalesce(types['stock_level'], 'missing')
                  WHEN 'missing' THEN 0
                  WHEN 'number' THEN TRY_CAST(trunc(TRY_CAST(texts['stock_level'] AS DOUBLE)) AS INTEGER)
                  WHEN 'boolean' THEN (texts['stock_level'] = 'true')::INTEGER
                  ELSE v['stock_level']::INTEGER END AS level
    FROM alertable_messages
)
WHERE topic = 'inventory_events' AND level <= 15 AND texts['product_id'] IS NOT NULL AND texts['sku'] IS NOT NULL
GROUP BY event_id
