-- What each customer's orders have brought in.
-- uses: fact_orders, silver_payments
SELECT user_id, sum(paid)::DECIMAL(22, 2) AS lifetime_value, count(DISTINCT order_id) AS total_orders,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM fact_orders
LEFT JOIN (SELECT order_id, amount AS paid FROM silver_payments WHERE payment_status = 'SUCCESS') USING (order_id)
GROUP BY user_id
