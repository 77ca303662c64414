-- The rows that each run writes to the standing fact_shipping, from all that the clean table then holds.
-- uses: shipping_written, fact_orders_written
WITH held AS (
    SELECT * FROM shipping_written
    UNION ALL
    SELECT * REPLACE (2 AS run_no) FROM shipping_written
    WHERE shipment_id NOT IN (SELECT shipment_id FROM shipping_written WHERE run_no = 2)
)
SELECT run_no,
       shipment_id, order_id, shipping_status, carrier,
       shipped_timestamp::DATE AS shipped_date, delivered_timestamp::DATE AS delivered_date
FROM held
WHERE order_id IN (SELECT order_id FROM fact_orders_written WHERE run_no <= held.run_no)
