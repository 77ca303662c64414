-- The fields and JSON types in the log's payloads.
-- uses: raw_log, document_fields, declared_fields
SELECT topic_name, schema_version, found.name AS field_name, json_type, count(*) AS occurrences,
       min(ingestion_date) AS first_seen, max(ingestion_date) AS last_seen, kind IS NOT NULL AS declared
FROM raw_log
JOIN document_fields AS found USING (doc)
LEFT JOIN declared_fields ON topic = topic_name AND declared_fields.name = found.name
WHERE source = 'log'
GROUP BY ALL
