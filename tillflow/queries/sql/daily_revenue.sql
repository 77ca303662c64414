-- Successful payments per day. The average is rounded in whole millionths, since DuckDB divides in doubles.
-- uses: fact_payments
SELECT payment_date AS date_day, sum(amount)::DECIMAL(22, 2) AS revenue, count(DISTINCT order_id) AS total_orders,
       (sign(revenue) * ((abs(revenue * 2000000)::HUGEINT + count(*)) // (2 * count(*))) * 0.000001)::DECIMAL(16, 6)
           AS avg_order_value
FROM fact_payments
WHERE payment_status = 'SUCCESS'
GROUP BY payment_date
