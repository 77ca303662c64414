-- What each order costs against what was paid.
-- uses: silver_orders, silver_payments
SELECT order_id, order_status, total_amount, count(payment_status) AS payments,
       coalesce(sum(amount) FILTER (payment_status = 'SUCCESS'), 0)::DECIMAL(22, 2) AS paid_amount,
       coalesce(sum(amount) FILTER (payment_status = 'REFUNDED'), 0)::DECIMAL(22, 2) AS refunded_amount,
       (paid_amount - if(order_status != 'CANCELLED', total_amount, 0))::DECIMAL(22, 2) AS balance,
       CASE WHEN order_status IS NULL THEN 'no_order' WHEN balance = 0 THEN 'settled' WHEN balance > 0 THEN 'overpaid'
            WHEN paid_amount = 0 THEN 'unpaid' ELSE 'underpaid' END AS outcome,
       count(*) FILTER (payment_status = 'SUCCESS' AND placed.currency != paid.currency) > 0 AS currency_mismatch
FROM silver_orders AS placed FULL JOIN silver_payments AS paid USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY order_id, order_status, total_amount
