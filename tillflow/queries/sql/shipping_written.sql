-- The rows that each run writes to shipping_clean.
-- uses: shipping_by_run
WITH eligible AS (
    SELECT * REPLACE (coalesce(carrier, 'UNKNOWN') AS carrier, coalesce(shipping_status, 'PENDING') AS shipping_status)
    FROM shipping_by_run
    QUALIFY count(*) OVER (PARTITION BY run_no, source_event_id) = 1
        AND shipment_id IS NOT NULL AND order_id IS NOT NULL
)
SELECT * FROM eligible
WHERE NOT EXISTS (
    SELECT 1 FROM eligible AS earlier
    WHERE earlier.run_no < eligible.run_no AND earlier.source_event_id = eligible.source_event_id
      AND earlier.shipment_id != eligible.shipment_id
)
