-- The constraints that the current entities break.
-- uses: silver_users, silver_products, silver_orders, silver_payments, silver_shipping, products_by_run,
-- uses: orders_by_run, payments_by_run, shipping_by_run
WITH own (table_name, entity_id, column_name, rule) AS (
    SELECT 'users', user_id, 'user_id', 'not_null' FROM silver_users WHERE user_id IS NULL
    UNION ALL SELECT 'products', product_id, 'product_id', 'not_null' FROM silver_products WHERE product_id IS NULL
    UNION ALL SELECT 'products', product_id, 'sku', 'not_null' FROM silver_products WHERE sku IS NULL
    UNION ALL SELECT 'orders', order_id, 'order_id', 'not_null' FROM silver_orders WHERE order_id IS NULL
    UNION ALL SELECT 'orders', order_id, 'user_id', 'not_null' FROM silver_orders WHERE user_id IS NULL
    UNION ALL SELECT 'orders', order_id, 'product_id', 'not_null' FROM silver_orders WHERE product_id IS NULL
    UNION ALL SELECT 'payments', payment_id, 'payment_id', 'not_null' FROM silver_payments WHERE payment_id IS NULL
    UNION ALL SELECT 'payments', payment_id, 'order_id', 'not_null' FROM silver_payments WHERE order_id IS NULL
    UNION ALL SELECT 'payments', payment_id, 'user_id', 'not_null' FROM silver_payments WHERE user_id IS NULL
    UNION ALL SELECT 'shipping', shipment_id, 'shipment_id', 'not_null' FROM silver_shipping WHERE shipment_id IS NULL
    UNION ALL SELECT 'shipping', shipment_id, 'order_id', 'not_null' FROM silver_shipping WHERE order_id IS NULL
    UNION ALL SELECT 'products', product_id, 'sku', 'unique'
    FROM products_by_run WHERE run_no = 2 QUALIFY count(sku) OVER (PARTITION BY sku) > 1
    UNION ALL SELECT 'orders', order_id, 'source_event_id', 'unique'
    FROM orders_by_run WHERE run_no = 2 QUALIFY count(source_event_id) OVER (PARTITION BY source_event_id) > 1
    UNION ALL SELECT 'payments', payment_id, 'source_event_id', 'unique'
    FROM payments_by_run WHERE run_no = 2 QUALIFY count(source_event_id) OVER (PARTITION BY source_event_id) > 1
    UNION ALL SELECT 'shipping', shipment_id, 'source_event_id', 'unique'
    FROM shipping_by_run WHERE run_no = 2 QUALIFY count(source_event_id) OVER (PARTITION BY source_event_id) > 1
), sound (table_name, entity_id) AS (
    SELECT * FROM (
        SELECT 'users', user_id FROM silver_users
        UNION ALL SELECT 'products', product_id FROM silver_products
        UNION ALL SELECT 'orders', order_id FROM silver_orders
        UNION ALL SELECT 'payments', payment_id FROM silver_payments
        UNION ALL SELECT 'shipping', shipment_id FROM silver_shipping
    )
    EXCEPT SELECT table_name, entity_id FROM own
), orphan_orders AS (
    SELECT sound.*, 'user_id', 'foreign_key'
    FROM sound JOIN silver_orders ON table_name = 'orders' AND entity_id = order_id
    WHERE user_id NOT IN (
        SELECT user_id FROM stored_users UNION SELECT entity_id FROM sound WHERE table_name = 'users'
    )
    UNION ALL SELECT sound.*, 'product_id', 'foreign_key'
    FROM sound JOIN silver_orders ON table_name = 'orders' AND entity_id = order_id
    WHERE product_id NOT IN (
        SELECT product_id FROM stored_products UNION SELECT entity_id FROM sound WHERE table_name = 'products'
    )
), loadable (order_id) AS (
    SELECT entity_id FROM sound WHERE table_name = 'orders' EXCEPT SELECT entity_id FROM orphan_orders
)
SELECT * FROM own
UNION ALL SELECT * FROM orphan_orders
UNION ALL SELECT sound.*, 'order_id', 'foreign_key'
FROM sound JOIN silver_payments ON table_name = 'payments' AND entity_id = payment_id
    ANTI JOIN loadable USING (order_id)
UNION ALL SELECT sound.*, 'order_id', 'foreign_key'
FROM sound JOIN silver_shipping ON table_name = 'shipping' AND entity_id = shipment_id
    ANTI JOIN loadable USING (order_id)
