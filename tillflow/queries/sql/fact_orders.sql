-- Current orders that resolve in both dimensions.
-- uses: silver_orders, dim_users, dim_products
SELECT order_id, user_id, product_id, order_timestamp::DATE AS order_date, quantity, total_amount, order_status
FROM silver_orders SEMI JOIN dim_users USING (user_id) SEMI JOIN dim_products USING (product_id)
