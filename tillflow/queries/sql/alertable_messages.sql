-- Messages with a usable id and time, valid or not, and the text and JSON type of all their fields.
-- uses: messages, document_values, document_fields
SELECT topic, arrival_ts, arrival_no, v, texts, types, v['event_id'] AS event_id,
       v['event_timestamp']::TIMESTAMP AS event_timestamp
FROM messages
JOIN document_values USING (doc)
JOIN (
    SELECT doc, map_from_entries(list((name, text))) AS texts, map_from_entries(list((name, json_type))) AS types
    FROM document_fields
    WHERE source = 'message'
    GROUP BY doc
) USING (doc)
WHERE v['event_id'] IS NOT NULL AND v['event_timestamp'] IS NOT NULL
