-- Values that should be unique but aren't.
-- uses: stg_orders, stg_payments, stg_users, stg_products, stg_shipping, silver_products
SELECT *, count(*) AS n_records
FROM (
    SELECT 'stg_orders', 'event_id', event_id FROM stg_orders
    UNION ALL SELECT 'stg_payments', 'event_id', event_id FROM stg_payments
    UNION ALL SELECT 'stg_users', 'event_id', event_id FROM stg_users
    UNION ALL SELECT 'stg_products', 'event_id', event_id FROM stg_products
    UNION ALL SELECT 'stg_shipping', 'event_id', event_id FROM stg_shipping
    UNION ALL SELECT 'silver_products', 'sku', sku FROM silver_products
) AS checked (model_name, column_name, unique_field)
GROUP BY ALL
HAVING count(unique_field) > 1
