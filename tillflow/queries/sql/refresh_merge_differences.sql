-- Where the refreshed and the standing star schema disagree. Rows are compared as JSON objects.
-- uses: dim_users, dim_products, fact_orders, fact_payments, fact_shipping, standing_dim_users,
-- uses: standing_dim_products, merge_fact_orders, merge_fact_payments, merge_fact_shipping
WITH refreshed (table_name, entity_id, one) AS (
    SELECT 'dim_users', user_id, to_json(item) FROM dim_users AS item
    UNION ALL SELECT 'dim_products', product_id, to_json(item) FROM dim_products AS item
    UNION ALL SELECT 'fact_orders', order_id, to_json(item) FROM fact_orders AS item
    UNION ALL SELECT 'fact_payments', payment_id, to_json(item) FROM fact_payments AS item
    UNION ALL SELECT 'fact_shipping', shipment_id, to_json(item) FROM fact_shipping AS item
), standing (table_name, entity_id, other) AS (
    SELECT 'dim_users', user_id, to_json(item) FROM standing_dim_users AS item
    UNION ALL SELECT 'dim_products', product_id, to_json(item) FROM standing_dim_products AS item
    UNION ALL SELECT 'fact_orders', order_id, to_json(item) FROM merge_fact_orders AS item
    UNION ALL SELECT 'fact_payments', payment_id, to_json(item) FROM merge_fact_payments AS item
    UNION ALL SELECT 'fact_shipping', shipment_id, to_json(item) FROM merge_fact_shipping AS item
), compared AS (
    SELECT table_name, entity_id,
           CASE WHEN other IS NULL THEN 'only_refresh' WHEN one IS NULL THEN 'only_merge' ELSE 'values'
               END AS difference,
           [name FOR name IN list_sort(json_keys(one)) IF (one ->> name) IS DISTINCT FROM (other ->> name)] AS changed
    FROM refreshed FULL JOIN standing USING (table_name, entity_id)
)
SELECT table_name, entity_id, difference,
    if(difference = 'values', array_to_string(changed, ','), NULL) AS changed_columns
FROM compared
WHERE entity_id IS NOT NULL AND (difference != 'values' OR len(changed) > 0)
