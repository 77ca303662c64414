-- Each rule that a message breaks.
-- uses: messages, field_values, documents, declared_fields
SELECT topic, partition_no, msg_offset, field_name, rule
FROM messages JOIN (
    SELECT doc, name AS field_name, rule FROM field_values WHERE source = 'message'
    UNION ALL SELECT doc, '$', fault FROM documents SEMI JOIN declared_fields USING (topic) WHERE source = 'message'
) USING (doc)
WHERE rule IS NOT NULL
