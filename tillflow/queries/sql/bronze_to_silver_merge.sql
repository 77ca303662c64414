-- What each run does to the clean tables.
-- uses: users_by_run, products_by_run, orders_by_run, payments_by_run, shipping_by_run, users_written,
-- uses: products_written, orders_written, payments_written, shipping_written
WITH offers (table_name, run_no, id) AS (
    SELECT 'users_clean', run_no, user_id FROM users_by_run
    UNION ALL SELECT 'products_clean', run_no, product_id FROM products_by_run
    UNION ALL SELECT 'orders_clean', run_no, order_id FROM orders_by_run
    UNION ALL SELECT 'payments_clean', run_no, payment_id FROM payments_by_run
    UNION ALL SELECT 'shipping_clean', run_no, shipment_id FROM shipping_by_run
), writes (table_name, run_no, id) AS (
    SELECT 'users_clean', run_no, user_id FROM users_written
    UNION ALL SELECT 'products_clean', run_no, product_id FROM products_written
    UNION ALL SELECT 'orders_clean', run_no, order_id FROM orders_written
    UNION ALL SELECT 'payments_clean', run_no, payment_id FROM payments_written
    UNION ALL SELECT 'shipping_clean', run_no, shipment_id FROM shipping_written
), first_writes AS (
    SELECT table_name, min(run_no) AS run_no, id FROM writes GROUP BY ALL
)
SELECT run AS run_no, name AS table_name,
       (SELECT count(*) FROM first_writes WHERE table_name = name AND run_no = run) AS inserted,
       (SELECT count(*) FROM (FROM writes EXCEPT FROM first_writes)
           WHERE table_name = name AND run_no = run) AS updated,
       (SELECT count(*) FROM (FROM offers EXCEPT FROM writes) WHERE table_name = name AND run_no = run) AS set_aside,
       (SELECT count(*) FROM first_writes WHERE table_name = name AND run_no <= run) AS total_rows
FROM (
    SELECT unnest([1, 2]) AS run, name
    FROM unnest(['users_clean', 'products_clean', 'orders_clean', 'payments_clean', 'shipping_clean'])
        AS loaded (name)
)
