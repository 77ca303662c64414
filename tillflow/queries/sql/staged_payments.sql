-- The readable events of payments_events, typed.
-- uses: readable_events
SELECT event_timestamp, ingestion_ts, event_id, ingestion_date,
       v['payment_id'] AS payment_id,
       v['order_id'] AS order_id,
       v['user_id'] AS user_id,
       coalesce(v['amount'], '0')::DECIMAL(12, 2) AS amount,
       coalesce(v['currency'], 'USD') AS currency,
       coalesce(v['payment_method'], 'CARD') AS payment_method,
       coalesce(v['payment_status'], 'PENDING') AS payment_status
FROM readable_events
WHERE topic_name = 'payments_events'
