-- The log after all accepted messages are upserted, with the key of each row's last document.
-- uses: raw_log, accepted_messages
SELECT event_id, ingestion_date, arg_min(topic_name, arrival_no) AS topic_name,
       arg_max(event_timestamp, arrival_no) AS event_timestamp, arg_max(payload, arrival_no) AS payload,
       arg_max(schema_version, arrival_no) AS schema_version, arg_min(source_service, arrival_no) AS source_service,
       arg_min(ingestion_ts, arrival_no) AS ingestion_ts, arg_min(created_at, arrival_no) AS created_at,
       arg_max(updated_at, arrival_no) AS updated_at, arg_max(doc, arrival_no) AS doc
FROM (
    SELECT *, 0 AS arrival_no FROM raw_log
    UNION ALL
    SELECT event_id, arrival_ts::DATE, topic, event_timestamp, text, coalesce(v['schema_version'], '1.0'),
           replace(topic, '_events', '_service'), arrival_ts, arrival_ts, arrival_ts, doc, arrival_no
    FROM accepted_messages
)
GROUP BY ALL
