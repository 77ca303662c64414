-- The messages that meet their topic's schema, with their values.
-- uses: messages, document_values
SELECT messages.*, v, v['event_id'] AS event_id, v['event_timestamp']::TIMESTAMP AS event_timestamp
FROM messages JOIN document_values USING (doc)
WHERE source = 'message' AND is_valid
