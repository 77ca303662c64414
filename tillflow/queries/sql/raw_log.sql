-- The raw log with its times in UTC, and a key for each row's document.
SELECT event_id, ingestion_date, topic_name, timezone('UTC', event_timestamp) AS event_timestamp, payload,
       schema_version, source_service, timezone('UTC', ingestion_ts) AS ingestion_ts,
       timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at,
       concat_ws('/', 'log', event_id, ingestion_date) AS doc
FROM events_raw
