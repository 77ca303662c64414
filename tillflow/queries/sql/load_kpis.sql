-- The KPIs that each run appends, without their ids, whose values are open.
-- uses: fact_payments_written, fact_orders_written
WITH runs (run, clock) AS (VALUES (1, TIMESTAMP '2024-02-12 00:00:00'), (2, TIMESTAMP '2024-02-26 18:15:00'))
SELECT 'daily_revenue' AS metric_name, clock AS metric_timestamp, (
    SELECT coalesce(sum(amount), 0)
    FROM (SELECT DISTINCT ON (payment_id) * FROM fact_payments_written WHERE run_no <= run ORDER BY run_no DESC)
    WHERE payment_status = 'SUCCESS' AND payment_date = clock::DATE
)::DECIMAL(18, 2) AS metric_value
FROM runs
UNION ALL
SELECT 'daily_orders', clock, (
    SELECT count(*)
    FROM (SELECT DISTINCT ON (order_id) * FROM fact_orders_written WHERE run_no <= run ORDER BY run_no DESC)
    WHERE order_date = clock::DATE
)::DECIMAL(18, 2)
FROM runs
