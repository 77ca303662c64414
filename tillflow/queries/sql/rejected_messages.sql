-- Each rejected message with its class of failure. The envelope's reason and layout are open.
-- uses: messages, contract_violations, document_fields
SELECT topic AS source_topic, partition_no, msg_offset, arrival_ts AS event_timestamp,
       CASE WHEN against_schema THEN 'schema_validation' ELSE 'unexpected_error' END AS failure_class,
       CASE WHEN against_schema THEN given.text END AS event_id
FROM messages
JOIN (
    SELECT topic, partition_no, msg_offset, bool_or(rule NOT IN ('utf8', 'json', 'format')) AS against_schema
    FROM contract_violations
    GROUP BY ALL
) USING (topic, partition_no, msg_offset)
LEFT JOIN (SELECT * FROM document_fields WHERE name = 'event_id' AND json_type = 'string') AS given USING (doc)
