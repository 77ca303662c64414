-- Daily revenue as the first run saw it against the whole log.
-- uses: payments_by_run, orders_by_run
SELECT date_day, coalesce(sum(earlier), 0)::DECIMAL(22, 2) AS revenue_before,
       coalesce(sum(later), 0)::DECIMAL(22, 2) AS revenue_after,
       (revenue_after - revenue_before)::DECIMAL(22, 2) AS revenue_change,
       count(*) - count(earlier) AS payments_added, count(*) - count(later) AS payments_removed,
       count(*) FILTER (earlier != later) AS payments_changed
FROM (
    SELECT payment_timestamp::DATE AS date_day, payment_id, sum(amount) FILTER (run_no = 1) AS earlier,
           sum(amount) FILTER (run_no = 2) AS later
    FROM payments_by_run
    SEMI JOIN (SELECT * FROM orders_by_run
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL) USING (run_no, order_id)
    WHERE payment_status = 'SUCCESS' AND payment_timestamp < DATE '2024-02-12'
    GROUP BY ALL
)
GROUP BY date_day
