-- Every calendar day with its orders and revenue.
-- uses: fact_orders, dim_date, daily_revenue
SELECT dim_date.*, (SELECT count(*) FROM fact_orders WHERE order_date = date_day) AS orders,
       coalesce(revenue, 0) AS revenue
FROM dim_date LEFT JOIN daily_revenue USING (date_day)
