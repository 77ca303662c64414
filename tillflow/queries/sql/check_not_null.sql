-- Staged events that lack an essential value.
-- uses: staged_orders, staged_payments, staged_users, staged_products, staged_shipping
SELECT * FROM (
    SELECT 'stg_orders', 'order_id', event_id, ingestion_date FROM staged_orders WHERE order_id IS NULL
    UNION ALL SELECT 'stg_orders', 'user_id', event_id, ingestion_date FROM staged_orders WHERE user_id IS NULL
    UNION ALL SELECT 'stg_orders', 'product_id', event_id, ingestion_date FROM staged_orders WHERE product_id IS NULL
    UNION ALL SELECT 'stg_payments', 'payment_id', event_id, ingestion_date FROM staged_payments
        WHERE payment_id IS NULL
    UNION ALL SELECT 'stg_payments', 'order_id', event_id, ingestion_date FROM staged_payments WHERE order_id IS NULL
    UNION ALL SELECT 'stg_payments', 'user_id', event_id, ingestion_date FROM staged_payments WHERE user_id IS NULL
    UNION ALL SELECT 'stg_users', 'user_id', event_id, ingestion_date FROM staged_users WHERE user_id IS NULL
    UNION ALL SELECT 'stg_users', 'email', event_id, ingestion_date FROM staged_users WHERE email IS NULL
    UNION ALL SELECT 'stg_products', 'product_id', event_id, ingestion_date FROM staged_products
        WHERE product_id IS NULL
    UNION ALL SELECT 'stg_products', 'sku', event_id, ingestion_date FROM staged_products WHERE sku IS NULL
    UNION ALL SELECT 'stg_shipping', 'shipment_id', event_id, ingestion_date FROM staged_shipping
        WHERE shipment_id IS NULL
    UNION ALL SELECT 'stg_shipping', 'order_id', event_id, ingestion_date FROM staged_shipping WHERE order_id IS NULL
) AS failures (model_name, column_name, event_id, ingestion_date)
