-- The event schemas.
WITH own (topic, name, kind, optional, minimum, choices) AS (VALUES
    ('orders_events', 'order_id', 'text', false, NULL, NULL),
    ('orders_events', 'user_id', 'text', false, NULL, NULL),
    ('orders_events', 'product_id', 'text', false, NULL, NULL),
    ('orders_events', 'quantity', 'int', false, 1, NULL),
    ('orders_events', 'unit_price', 'money', false, 0, NULL),
    ('orders_events', 'total_amount', 'money', false, 0, NULL),
    ('orders_events', 'currency', 'text', false, NULL, ['USD', 'EUR', 'INR']),
    ('orders_events', 'order_status', 'text', false, NULL, ['PLACED', 'CONFIRMED', 'CANCELLED', 'FULFILLED']),
    ('payments_events', 'payment_id', 'text', false, NULL, NULL),
    ('payments_events', 'order_id', 'text', false, NULL, NULL),
    ('payments_events', 'user_id', 'text', false, NULL, NULL),
    ('payments_events', 'amount', 'money', false, 0, NULL),
    ('payments_events', 'currency', 'text', false, NULL, ['USD', 'EUR', 'INR']),
    ('payments_events', 'payment_method', 'text', false, NULL, ['CARD', 'UPI', 'PAYPAL', 'NET_BANKING']),
    ('payments_events', 'payment_status', 'text', false, NULL, ['SUCCESS', 'FAILED', 'PENDING', 'REFUNDED']),
    ('users_events', 'user_id', 'text', false, NULL, NULL),
    ('users_events', 'email', 'text', false, NULL, NULL),
    ('users_events', 'full_name', 'text', false, NULL, NULL),
    ('users_events', 'city', 'text', true, NULL, NULL),
    ('users_events', 'country', 'text', true, NULL, NULL),
    ('users_events', 'signup_ts', 'time', true, NULL, NULL),
    ('users_events', 'is_active', 'boolean', false, NULL, NULL),
    ('product_catalog_events', 'product_id', 'text', false, NULL, NULL),
    ('product_catalog_events', 'sku', 'text', false, NULL, NULL),
    ('product_catalog_events', 'product_name', 'text', false, NULL, NULL),
    ('product_catalog_events', 'category', 'text', true, NULL, NULL),
    ('product_catalog_events', 'unit_price', 'money', false, 0, NULL),
    ('product_catalog_events', 'is_active', 'boolean', false, NULL, NULL),
    ('shipping_events', 'shipment_id', 'text', false, NULL, NULL),
    ('shipping_events', 'order_id', 'text', false, NULL, NULL),
    ('shipping_events', 'carrier', 'text', false, NULL, NULL),
    ('shipping_events', 'shipping_status', 'text', false, NULL, ['PENDING', 'SHIPPED', 'IN_TRANSIT', 'DELIVERED']),
    ('shipping_events', 'estimated_delivery_date', 'date', false, NULL, NULL),
    ('shipping_events', 'shipped_timestamp', 'time', true, NULL, NULL),
    ('shipping_events', 'delivered_timestamp', 'time', true, NULL, NULL),
    ('inventory_events', 'product_id', 'text', false, NULL, NULL),
    ('inventory_events', 'sku', 'text', false, NULL, NULL),
    ('inventory_events', 'warehouse_id', 'text', false, NULL, NULL),
    ('inventory_events', 'stock_level', 'int', false, 0, NULL),
    ('inventory_events', 'reorder_level', 'int', false, 0, NULL)
)
SELECT *, true AS is_own FROM own
UNION SELECT topic, 'event_id', 'uuid', false, NULL, NULL, false FROM own
UNION SELECT topic, 'event_timestamp', 'time', false, NULL, NULL, false FROM own
UNION SELECT topic, 'schema_version', 'text', true, NULL, NULL, false FROM own
