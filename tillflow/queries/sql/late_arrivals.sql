-- The delay of each accepted message.
-- uses: accepted_messages
SELECT topic, partition_no, msg_offset, event_id, event_timestamp, arrival_ts,
       epoch_us(arrival_ts) - epoch_us(event_timestamp) AS delay_micros,
       arrival_ts > event_timestamp + INTERVAL 30 MINUTE AS is_late
FROM accepted_messages
