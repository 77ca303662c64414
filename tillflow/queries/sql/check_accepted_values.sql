-- Statuses that are off their lists.
-- uses: stg_orders, stg_payments
SELECT 'stg_orders' AS model_name, 'order_status' AS column_name, order_status AS value_field, count(*) AS n_records
FROM stg_orders
WHERE order_status NOT IN ('PLACED', 'CONFIRMED', 'CANCELLED', 'FULFILLED')
GROUP BY order_status
UNION ALL
SELECT 'stg_payments', 'payment_status', payment_status, count(*)
FROM stg_payments
WHERE payment_status NOT IN ('SUCCESS', 'FAILED', 'PENDING', 'REFUNDED')
GROUP BY payment_status
