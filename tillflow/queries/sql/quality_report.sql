-- The failures of each data test.
-- uses: stg_orders, stg_payments, stg_users, stg_products, stg_shipping, dim_users, dim_products, dim_date,
-- uses: fact_orders, fact_payments, fact_shipping, check_accepted_values
WITH identifiers (model_name, column_name, ids) AS (
    SELECT 'stg_orders', 'event_id', coalesce(list(event_id::VARCHAR), []) FROM stg_orders
    UNION ALL SELECT 'stg_payments', 'event_id', coalesce(list(event_id::VARCHAR), []) FROM stg_payments
    UNION ALL SELECT 'stg_users', 'event_id', coalesce(list(event_id::VARCHAR), []) FROM stg_users
    UNION ALL SELECT 'stg_products', 'event_id', coalesce(list(event_id::VARCHAR), []) FROM stg_products
    UNION ALL SELECT 'stg_shipping', 'event_id', coalesce(list(event_id::VARCHAR), []) FROM stg_shipping
    UNION ALL SELECT 'dim_users', 'user_id', coalesce(list(user_id::VARCHAR), []) FROM dim_users
    UNION ALL SELECT 'dim_products', 'product_id', coalesce(list(product_id::VARCHAR), []) FROM dim_products
    UNION ALL SELECT 'dim_date', 'date_day', coalesce(list(date_day::VARCHAR), []) FROM dim_date
    UNION ALL SELECT 'fact_orders', 'order_id', coalesce(list(order_id::VARCHAR), []) FROM fact_orders
    UNION ALL SELECT 'fact_payments', 'payment_id', coalesce(list(payment_id::VARCHAR), []) FROM fact_payments
    UNION ALL SELECT 'fact_shipping', 'shipment_id', coalesce(list(shipment_id::VARCHAR), []) FROM fact_shipping
), counted (model_name, column_name, check_name, failures) AS (
    SELECT model_name, column_name, 'not_null', len(ids) - list_count(ids) FROM identifiers
    UNION ALL SELECT model_name, column_name, 'unique',
        (SELECT count(*) FROM (SELECT id FROM unnest(ids) AS listed (id) GROUP BY id HAVING count(id) > 1))
    FROM identifiers
    UNION ALL SELECT 'stg_users', 'email', 'not_null', count(*) FROM stg_users WHERE email IS NULL
    UNION ALL SELECT 'stg_orders', 'order_status', 'accepted_values', count(*)
    FROM check_accepted_values WHERE model_name = 'stg_orders'
    UNION ALL SELECT 'stg_payments', 'payment_status', 'accepted_values', count(*)
    FROM check_accepted_values WHERE model_name = 'stg_payments'
    UNION ALL SELECT 'fact_orders', 'user_id', 'relationships', count(user_id)
    FROM fact_orders ANTI JOIN dim_users USING (user_id)
    UNION ALL SELECT 'fact_orders', 'product_id', 'relationships', count(product_id)
    FROM fact_orders ANTI JOIN dim_products USING (product_id)
    UNION ALL SELECT 'fact_payments', 'order_id', 'relationships', count(order_id)
    FROM fact_payments ANTI JOIN fact_orders USING (order_id)
    UNION ALL SELECT 'fact_shipping', 'order_id', 'relationships', count(order_id)
    FROM fact_shipping ANTI JOIN fact_orders USING (order_id)
)
SELECT *, failures != 0 AS should_warn, failures != 0 AS should_error FROM counted
