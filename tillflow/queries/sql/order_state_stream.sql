-- The state of every order.
-- uses: orders_by_run, staged_orders
SELECT order_id, user_id, product_id, quantity, total_amount, order_status, order_timestamp, source_event_id,
       first_timestamp, versions
FROM orders_by_run
JOIN (
    SELECT order_id, min(event_timestamp) AS first_timestamp, count(*) AS versions FROM staged_orders GROUP BY order_id
) USING (order_id)
WHERE run_no = 2
