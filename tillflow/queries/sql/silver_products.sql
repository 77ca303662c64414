-- The last event per product_id in the whole log.
-- uses: products_by_run
SELECT * EXCLUDE (run_no) FROM products_by_run WHERE run_no = 2
