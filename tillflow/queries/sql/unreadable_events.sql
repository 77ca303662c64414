-- The log rows that staging cannot read.
-- uses: raw_log, document_values, declared_fields
SELECT event_id, ingestion_date, topic_name, coalesce(bad_fields, '$') AS bad_fields
FROM raw_log LEFT JOIN document_values USING (doc)
WHERE topic_name IN (SELECT topic FROM declared_fields) AND (source IS NULL OR bad_fields IS NOT NULL)
