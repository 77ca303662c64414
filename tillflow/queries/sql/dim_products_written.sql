-- The rows that each run writes to the standing dim_products, from all that the clean table then holds.
-- uses: products_written
WITH held AS (
    SELECT * FROM products_written
    UNION ALL
    SELECT * REPLACE (2 AS run_no) FROM products_written
    WHERE product_id NOT IN (SELECT product_id FROM products_written WHERE run_no = 2)
)
SELECT * EXCLUDE (event_timestamp) FROM held
