-- The table products_clean after both runs.
-- uses: products_written
SELECT * EXCLUDE (run_no),
       if(min(run_no) OVER (PARTITION BY product_id) = 1,
           TIMESTAMP '2024-02-12 00:00:00', TIMESTAMP '2024-02-26 18:15:00')
           AS created_at,
       if(run_no = 1, TIMESTAMP '2024-02-12 00:00:00', TIMESTAMP '2024-02-26 18:15:00') AS updated_at
FROM products_written
QUALIFY run_no = max(run_no) OVER (PARTITION BY product_id)
