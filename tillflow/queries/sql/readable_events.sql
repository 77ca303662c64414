-- The log rows that staging can read, with their values.
-- uses: raw_log, document_values
SELECT event_timestamp, ingestion_ts, event_id, ingestion_date, topic_name, v
FROM raw_log JOIN document_values USING (doc)
WHERE source = 'log' AND bad_fields IS NULL
