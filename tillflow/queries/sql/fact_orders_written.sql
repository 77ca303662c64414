-- The rows that each run writes to the standing fact_orders, from all that the clean table then holds.
-- uses: orders_written, dim_users_written, dim_products_written
WITH held AS (
    SELECT * FROM orders_written
    UNION ALL
    SELECT * REPLACE (2 AS run_no) FROM orders_written
    WHERE order_id NOT IN (SELECT order_id FROM orders_written WHERE run_no = 2)
)
SELECT run_no,
       order_id, user_id, product_id, order_timestamp::DATE AS order_date, quantity, total_amount, order_status
FROM held
WHERE user_id IN (
    SELECT user_id FROM stored_users UNION SELECT user_id FROM dim_users_written WHERE run_no <= held.run_no
) AND product_id IN (
    SELECT product_id FROM stored_products UNION SELECT product_id FROM dim_products_written WHERE run_no <= held.run_no
)
