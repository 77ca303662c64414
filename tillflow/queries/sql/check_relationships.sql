-- Current rows whose parent doesn't exist.
-- uses: silver_orders, silver_users, silver_products, silver_payments, silver_shipping
SELECT * FROM (
    SELECT 'silver_orders', 'user_id', order_id, user_id
    FROM silver_orders ANTI JOIN silver_users USING (user_id)
    UNION ALL SELECT 'silver_orders', 'product_id', order_id, product_id
    FROM silver_orders ANTI JOIN silver_products USING (product_id)
    UNION ALL SELECT 'silver_payments', 'order_id', payment_id, order_id
    FROM silver_payments ANTI JOIN silver_orders USING (order_id)
    UNION ALL SELECT 'silver_shipping', 'order_id', shipment_id, order_id
    FROM silver_shipping ANTI JOIN silver_orders USING (order_id)
) AS orphans (model_name, column_name, child_id, from_field)
WHERE from_field IS NOT NULL
