-- The size and money total of the twenty refreshed models.
-- uses: stg_orders, stg_payments, stg_users, stg_products, stg_shipping, silver_orders, silver_payments,
-- uses: silver_users, silver_products, silver_shipping, dim_users, dim_products, dim_date, fact_orders,
-- uses: fact_payments, fact_shipping, daily_revenue, customer_lifetime_value, top_selling_products, conversion_rate
SELECT * REPLACE (amount_total::DECIMAL(22, 2) AS amount_total)
FROM (
    SELECT 'stg_orders', 'bronze', 'view', count(*), sum(total_amount) FROM stg_orders
    UNION ALL SELECT 'stg_payments', 'bronze', 'view', count(*), sum(amount) FROM stg_payments
    UNION ALL SELECT 'stg_users', 'bronze', 'view', count(*), NULL FROM stg_users
    UNION ALL SELECT 'stg_products', 'bronze', 'view', count(*), sum(unit_price) FROM stg_products
    UNION ALL SELECT 'stg_shipping', 'bronze', 'view', count(*), NULL FROM stg_shipping
    UNION ALL SELECT 'silver_orders', 'silver', 'table', count(*), sum(total_amount) FROM silver_orders
    UNION ALL SELECT 'silver_payments', 'silver', 'table', count(*), sum(amount) FROM silver_payments
    UNION ALL SELECT 'silver_users', 'silver', 'table', count(*), NULL FROM silver_users
    UNION ALL SELECT 'silver_products', 'silver', 'table', count(*), sum(unit_price) FROM silver_products
    UNION ALL SELECT 'silver_shipping', 'silver', 'table', count(*), NULL FROM silver_shipping
    UNION ALL SELECT 'dim_users', 'gold', 'table', count(*), NULL FROM dim_users
    UNION ALL SELECT 'dim_products', 'gold', 'table', count(*), sum(unit_price) FROM dim_products
    UNION ALL SELECT 'dim_date', 'gold', 'table', count(*), NULL FROM dim_date
    UNION ALL SELECT 'fact_orders', 'gold', 'table', count(*), sum(total_amount) FROM fact_orders
    UNION ALL SELECT 'fact_payments', 'gold', 'table', count(*), sum(amount) FROM fact_payments
    UNION ALL SELECT 'fact_shipping', 'gold', 'table', count(*), NULL FROM fact_shipping
    UNION ALL SELECT 'daily_revenue', 'gold', 'table', count(*), sum(revenue) FROM daily_revenue
    UNION ALL SELECT 'customer_lifetime_value', 'gold', 'table', count(*), sum(lifetime_value)
        FROM customer_lifetime_value
    UNION ALL SELECT 'top_selling_products', 'gold', 'table', count(*), sum(gross_sales) FROM top_selling_products
    UNION ALL SELECT 'conversion_rate', 'gold', 'table', count(*), NULL FROM conversion_rate
) AS models (model_name, layer, kind, row_count, amount_total)
