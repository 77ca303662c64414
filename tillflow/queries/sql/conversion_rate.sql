-- Successful payments made per order placed, rounded in whole hundredths of a percent.
-- uses: fact_payments, fact_orders
SELECT *, ((20000 * paid_orders + order_events) // (2 * order_events) * 0.01)::DECIMAL(18, 2) AS conversion_rate_pct
FROM (
    SELECT user_id, count(*) AS order_events,
           (SELECT count(*) FROM fact_payments
               WHERE user_id = placed.user_id AND payment_status = 'SUCCESS') AS paid_orders
    FROM fact_orders AS placed
    GROUP BY user_id
)
