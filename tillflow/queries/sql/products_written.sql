-- The rows that each run writes to products_clean.
-- uses: products_by_run
WITH eligible AS (
    SELECT * REPLACE (coalesce(product_name, 'Unknown Product') AS product_name)
    FROM products_by_run
    QUALIFY count(*) OVER (PARTITION BY run_no, sku) = 1
        AND product_id IS NOT NULL AND sku IS NOT NULL
)
SELECT * FROM eligible
WHERE NOT EXISTS (
    SELECT 1 FROM eligible AS earlier
    WHERE earlier.run_no < eligible.run_no AND earlier.sku = eligible.sku
      AND earlier.product_id != eligible.product_id
)
