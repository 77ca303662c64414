-- The rows that each run writes to orders_clean.
-- uses: orders_by_run
WITH eligible AS (
    SELECT *
    FROM orders_by_run
    QUALIFY count(*) OVER (PARTITION BY run_no, source_event_id) = 1
        AND order_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT * FROM eligible
WHERE NOT EXISTS (
    SELECT 1 FROM eligible AS earlier
    WHERE earlier.run_no < eligible.run_no AND earlier.source_event_id = eligible.source_event_id
      AND earlier.order_id != eligible.order_id
)
