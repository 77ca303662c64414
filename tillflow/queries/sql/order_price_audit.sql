-- Each order's first price against the catalog price of that moment.
-- uses: staged_products, first_orders
WITH prices AS (
    SELECT product_id, event_timestamp, unit_price AS catalog_price
    FROM staged_products
    QUALIFY row_number() OVER (
        PARTITION BY product_id, event_timestamp ORDER BY ingestion_ts DESC, event_id DESC, ingestion_date DESC
    ) = 1
)
SELECT order_id, product_id, first_orders.event_timestamp AS placed_at, quantity, unit_price, catalog_price,
       (quantity * (unit_price::DECIMAL(24, 2) - catalog_price))::DECIMAL(24, 2) AS price_gap,
       CASE sign(unit_price - catalog_price) WHEN 0 THEN 'match' WHEN -1 THEN 'below' WHEN 1 THEN 'above'
            ELSE 'no_price' END AS verdict
FROM first_orders ASOF LEFT JOIN prices USING (product_id, event_timestamp)
