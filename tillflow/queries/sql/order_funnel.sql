-- Each day's new orders through payment, shipping and delivery.
-- uses: staged_payments, staged_shipping, staged_orders, silver_orders
SELECT placed_date, count(*) AS orders, count(*) FILTER (is_paid) AS paid,
       count(*) FILTER (is_paid AND is_shipped) AS shipped, count(*) FILTER (is_paid AND is_delivered) AS delivered,
       count(*) FILTER (order_status = 'CANCELLED') AS cancelled
FROM (
    SELECT order_id, min(event_timestamp)::DATE AS placed_date,
           order_id IN (SELECT order_id FROM staged_payments WHERE payment_status = 'SUCCESS') AS is_paid,
           order_id IN (
               SELECT order_id FROM staged_shipping WHERE shipping_status IN ('SHIPPED', 'IN_TRANSIT', 'DELIVERED')
           ) AS is_shipped,
           order_id IN (SELECT order_id FROM staged_shipping WHERE shipping_status = 'DELIVERED') AS is_delivered
    FROM staged_orders
    GROUP BY order_id
) JOIN silver_orders USING (order_id)
GROUP BY placed_date
