-- The last event per payment_id among the rows that each of the two scheduled runs sees.
-- uses: staged_payments
SELECT * EXCLUDE (event_timestamp, ingestion_ts, event_id, ingestion_date), event_timestamp AS payment_timestamp,
       event_id AS source_event_id
FROM staged_payments
    JOIN (VALUES (1), (2)) AS runs (run_no) ON run_no = 2 OR ingestion_ts < TIMESTAMP '2024-02-12 00:00:00'
QUALIFY row_number() OVER (
    PARTITION BY run_no, payment_id ORDER BY event_timestamp DESC, ingestion_ts DESC, event_id DESC, ingestion_date DESC
) = 1
