-- One topic's day of the log.
-- uses: raw_log
SELECT event_id, topic_name, ingestion_date, event_timestamp, payload, schema_version, source_service, ingestion_ts
FROM raw_log
WHERE topic_name = 'payments_events' AND ingestion_date = DATE '2024-02-02'
