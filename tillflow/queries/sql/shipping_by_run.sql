-- The last event per shipment_id among the rows that each of the two scheduled runs sees.
-- uses: staged_shipping
SELECT * EXCLUDE (event_timestamp, ingestion_ts, event_id, ingestion_date),
       event_id AS source_event_id
FROM staged_shipping
    JOIN (VALUES (1), (2)) AS runs (run_no) ON run_no = 2 OR ingestion_ts < TIMESTAMP '2024-02-12 00:00:00'
QUALIFY row_number() OVER (
    PARTITION BY run_no, shipment_id
        ORDER BY event_timestamp DESC, ingestion_ts DESC, event_id DESC, ingestion_date DESC
) = 1
