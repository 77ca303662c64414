-- Each distinct message with its place in arrival order. The text is null for invalid UTF-8.
SELECT topic, partition_no, msg_offset, timezone('UTC', arrival_ts) AS arrival_ts, msg_value,
       try(decode(msg_value)) AS text, concat_ws('/', 'message', topic, partition_no, msg_offset) AS doc,
       row_number() OVER (ORDER BY arrival_ts, topic, partition_no, msg_offset) AS arrival_no
FROM (SELECT DISTINCT * FROM topic_messages)
