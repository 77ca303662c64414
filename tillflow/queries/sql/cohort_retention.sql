-- Weekly cohorts and how many of their users order in later weeks.
-- uses: fact_orders
WITH placed AS (
    SELECT user_id, total_amount, date_trunc('week', order_date)::DATE AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM fact_orders
    WHERE order_status != 'CANCELLED' AND user_id != 'USR-0000'
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, cohort_size,
       count(DISTINCT user_id) AS active_users, sum(total_amount)::DECIMAL(22, 2) AS gross_sales,
       ((20000 * active_users + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(5, 2) AS retention_pct
FROM placed JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size
    FROM placed GROUP BY ALL) USING (cohort_week)
GROUP BY 1, 2, 3
