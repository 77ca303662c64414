-- Current products, and placeholders for ordered ids without a usable record.
-- uses: silver_orders, silver_products
WITH missing AS (
    SELECT product_id FROM silver_orders
    EXCEPT SELECT product_id FROM silver_products WHERE category IS DISTINCT FROM 'Unknown' OR unit_price >= 0
)
SELECT * EXCLUDE (event_timestamp)
FROM silver_products AS known ANTI JOIN missing ON known.product_id IS NOT DISTINCT FROM missing.product_id
UNION ALL
SELECT product_id, concat('SKU-', replace(product_id, 'PRD-', '')), product_id, 'Unknown', 0, true FROM missing
