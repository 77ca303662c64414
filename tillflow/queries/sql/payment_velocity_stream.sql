-- Payers with three or more payments in a ten-minute window.
-- uses: accepted_messages
SELECT v['user_id'] AS user_id, time_bucket(INTERVAL 5 MINUTE, event_timestamp) - to_minutes(back) AS window_start,
       count(DISTINCT v['payment_id']) AS payments,
       count(DISTINCT v['payment_id']) FILTER (v['payment_status'] = 'FAILED') AS failed_payments,
       max(v['amount']::DECIMAL(12, 2)) AS max_amount
FROM (SELECT *, unnest([0, 5]) AS back FROM accepted_messages WHERE topic = 'payments_events')
GROUP BY ALL
HAVING payments >= 3
