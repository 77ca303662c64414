-- Runs of equal statuses, found as the difference of two row numbers, each beside the run after it.
-- uses: staged_orders, staged_payments, staged_shipping
WITH statuses AS (
    SELECT 'orders_events' AS topic_name, order_id AS id, order_status AS status, * FROM staged_orders
    UNION ALL BY NAME
    SELECT 'payments_events' AS topic_name, payment_id AS id, payment_status AS status, * FROM staged_payments
    UNION ALL BY NAME
    SELECT 'shipping_events' AS topic_name, shipment_id AS id, shipping_status AS status, * FROM staged_shipping
), numbered AS (
    SELECT *, row_number() OVER (
               PARTITION BY topic_name, id ORDER BY event_timestamp, ingestion_ts, event_id, ingestion_date
           ) AS event_no
    FROM statuses
    WHERE id IS NOT NULL AND status IS NOT NULL
), runs AS (
    SELECT *, event_no - row_number() OVER (PARTITION BY topic_name, id, status ORDER BY event_no) AS run FROM numbered
), steps AS (
    SELECT topic_name, id, status AS from_status, lead(status) OVER entity AS to_status, count(*) AS length,
           epoch_us(lead(min(event_timestamp)) OVER entity) - epoch_us(min(event_timestamp)) AS micros
    FROM runs
    GROUP BY topic_name, id, status, run
    WINDOW entity AS (PARTITION BY topic_name, id ORDER BY min(event_no))
)
SELECT topic_name, from_status, to_status, count(*) AS stays, count(DISTINCT id) AS entities,
       sum(length)::BIGINT AS events, sum(micros)::DOUBLE / count(*) / 3600000000 AS mean_hours,
       max(micros) / 3600000000 AS max_hours
FROM steps
GROUP BY ALL
