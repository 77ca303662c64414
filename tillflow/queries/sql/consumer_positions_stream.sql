-- How far each consumer group has read.
-- uses: declared_fields
SELECT group_name, topic, partition_no, count(*) AS deliveries, min(msg_offset) AS first_offset,
       max(msg_offset) + 1 AS next_offset, timezone('UTC', max(arrival_ts)) AS last_arrival_ts
FROM (
    SELECT 'bronze' AS group_name, * FROM topic_messages WHERE topic IN (SELECT topic FROM declared_fields)
    UNION ALL
    SELECT 'monitoring', * FROM topic_messages
    WHERE (topic = 'dlq_events' OR topic IN (SELECT topic FROM declared_fields))
      AND timezone('UTC', arrival_ts) >= TIMESTAMP '2024-03-01 00:00:00'
)
GROUP BY ALL
