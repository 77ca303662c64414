-- The rows that each run writes to payments_clean.
-- uses: payments_by_run
WITH eligible AS (
    SELECT *
    FROM payments_by_run
    QUALIFY count(*) OVER (PARTITION BY run_no, source_event_id) = 1
        AND payment_id IS NOT NULL AND order_id IS NOT NULL AND user_id IS NOT NULL
)
SELECT * FROM eligible
WHERE NOT EXISTS (
    SELECT 1 FROM eligible AS earlier
    WHERE earlier.run_no < eligible.run_no AND earlier.source_event_id = eligible.source_event_id
      AND earlier.payment_id != eligible.payment_id
)
