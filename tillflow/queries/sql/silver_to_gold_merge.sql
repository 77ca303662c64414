-- What each run does to the standing star schema. Run 0 stands for the imported rows.
-- uses: orders_written, payments_written, shipping_written, dim_users_written, dim_products_written,
-- uses: fact_orders_written, fact_payments_written, fact_shipping_written, load_kpis
WITH offers (table_name, run_no, id) AS (
    SELECT 'fact_orders', unnest([run_no, 2]), order_id FROM orders_written
    UNION ALL SELECT 'fact_payments', unnest([run_no, 2]), payment_id FROM payments_written
    UNION ALL SELECT 'fact_shipping', unnest([run_no, 2]), shipment_id FROM shipping_written
), writes (table_name, run_no, id) AS (
    SELECT 'dim_users', run_no, user_id FROM dim_users_written
    UNION ALL SELECT 'dim_products', run_no, product_id FROM dim_products_written
    UNION ALL SELECT 'fact_orders', run_no, order_id FROM fact_orders_written
    UNION ALL SELECT 'fact_payments', run_no, payment_id FROM fact_payments_written
    UNION ALL SELECT 'fact_shipping', run_no, shipment_id FROM fact_shipping_written
    UNION ALL SELECT 'dim_users', 0, user_id FROM stored_users
    UNION ALL SELECT 'dim_products', 0, product_id FROM stored_products
    UNION ALL SELECT 'metrics', 0, metric_id::VARCHAR FROM stored_metrics
    UNION ALL SELECT 'metrics', dense_rank() OVER (ORDER BY metric_timestamp), metric_name || metric_timestamp
        FROM load_kpis
    UNION ALL SELECT 'dim_date', min(run_no), (today + range::INTEGER)::VARCHAR
    FROM (SELECT unnest([1, 2]) AS run_no, unnest([DATE '2024-02-12', DATE '2024-02-26']) AS today, *
        FROM range(-365, 366))
    GROUP BY 3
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
    FROM unnest(['dim_users', 'dim_products', 'fact_orders', 'fact_payments', 'fact_shipping', 'dim_date', 'metrics'])
        AS loaded (name)
)
