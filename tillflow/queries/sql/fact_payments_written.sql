-- The rows that each run writes to the standing fact_payments, from all that the clean table then holds.
-- uses: payments_written, fact_orders_written
WITH held AS (
    SELECT * FROM payments_written
    UNION ALL
    SELECT * REPLACE (2 AS run_no) FROM payments_written
    WHERE payment_id NOT IN (SELECT payment_id FROM payments_written WHERE run_no = 2)
)
SELECT run_no,
       payment_id, order_id, user_id, payment_timestamp::DATE AS payment_date, amount, payment_method, payment_status
FROM held
WHERE order_id IN (SELECT order_id FROM fact_orders_written WHERE run_no <= held.run_no)
