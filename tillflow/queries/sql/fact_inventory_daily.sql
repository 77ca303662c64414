-- Every day of every product and warehouse, with the last reading and the last price up to that day.
-- uses: stock_readings, staged_products
WITH days AS (
    SELECT product_id, warehouse_id,
           unnest(generate_series(min(event_timestamp)::DATE, DATE '2024-02-26', INTERVAL 1 DAY))::DATE AS date_day
    FROM stock_readings
    GROUP BY product_id, warehouse_id
), closings AS (
    SELECT days.*, max((event_timestamp, ingestion_ts, event_id, ingestion_date, stock_level))[5] AS stock_level,
           max(event_timestamp) AS read_at
    FROM days JOIN stock_readings USING (product_id, warehouse_id)
    WHERE event_timestamp::DATE <= date_day
    GROUP BY ALL
), prices AS (
    SELECT product_id, date_day,
           max((event_timestamp, ingestion_ts, event_id, ingestion_date, unit_price))[5] AS unit_price
    FROM (SELECT DISTINCT product_id, date_day FROM days) JOIN staged_products USING (product_id)
    WHERE event_timestamp::DATE <= date_day
    GROUP BY ALL
)
SELECT closings.*,
       stock_level::BIGINT - lag(stock_level) OVER (PARTITION BY product_id, warehouse_id ORDER BY date_day)
           AS stock_change,
       unit_price, (stock_level * unit_price::DECIMAL(22, 2))::DECIMAL(22, 2) AS stock_value
FROM closings LEFT JOIN prices USING (product_id, date_day)
