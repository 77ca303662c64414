-- The events that repaired dead letters recover.
-- uses: letters, document_values
SELECT v['event_id'] AS event_id, source_topic AS topic_name, v['event_timestamp']::TIMESTAMP AS event_timestamp,
       letters.event_timestamp AS failed_at, repaired_fields
FROM letters JOIN document_values USING (doc)
WHERE source = 'letter' AND is_valid AND v['event_id'] NOT IN (SELECT lower(event_id) FROM events_raw)
QUALIFY row_number() OVER (PARTITION BY v['event_id'] ORDER BY failed_at DESC, source_topic DESC, payload DESC) = 1
