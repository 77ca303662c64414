-- Revenue by currency, country and category at three depths.
-- uses: silver_payments, fact_orders, silver_users, silver_products
SELECT depth, currency, if(depth >= 2, coalesce(country, 'Unknown'), 'ALL') AS country,
       if(depth = 3, coalesce(category, 'Unknown'), 'ALL') AS category, sum(amount)::DECIMAL(22, 2) AS revenue,
       count(*) AS payments, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers
FROM (SELECT order_id, amount, currency, unnest([1, 2, 3]) AS depth FROM silver_payments
    WHERE payment_status = 'SUCCESS')
JOIN fact_orders USING (order_id)
LEFT JOIN silver_users USING (user_id)
LEFT JOIN silver_products USING (product_id)
GROUP BY 1, 2, 3, 4
