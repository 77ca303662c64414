-- Current shipments of the orders in the fact.
-- uses: silver_shipping, fact_orders
SELECT shipment_id, order_id, shipping_status, carrier,
       shipped_timestamp::DATE AS shipped_date, delivered_timestamp::DATE AS delivered_date
FROM silver_shipping SEMI JOIN fact_orders USING (order_id)
