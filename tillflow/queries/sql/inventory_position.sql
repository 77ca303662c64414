-- Each product's latest stock and its days of cover.
-- uses: stock_readings, fact_orders
WITH stock AS (
    SELECT product_id, count(*) AS warehouses, sum(stock_level)::BIGINT AS stock_on_hand,
           count(*) FILTER (stock_level <= reorder_level) AS warehouses_to_reorder
    FROM (
        SELECT DISTINCT ON (product_id, warehouse_id) * FROM stock_readings
        ORDER BY event_timestamp DESC, ingestion_ts DESC, event_id DESC, ingestion_date DESC
    )
    GROUP BY product_id
), demand AS (
    SELECT product_id, sum(quantity)::BIGINT AS units
    FROM fact_orders
    WHERE order_status != 'CANCELLED' AND order_date BETWEEN DATE '2024-02-13' AND DATE '2024-02-26'
    GROUP BY product_id
)
SELECT stock.*, coalesce(units, 0) AS units_14d,
       CASE WHEN units > 0 THEN sign(stock_on_hand) * ((2800 * abs(stock_on_hand) + units) // (2 * units)) * 0.01
       END::DECIMAL(18, 2) AS days_of_cover
FROM stock LEFT JOIN demand USING (product_id)
