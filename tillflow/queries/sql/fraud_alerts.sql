-- The fraud alerts without their ids, whose values are open.
-- uses: alertable_messages
SELECT event_id, first(texts['order_id'] ORDER BY arrival_no) AS order_id,
       first(texts['user_id'] ORDER BY arrival_no) AS user_id,
           arg_min(v['amount'], arrival_no)::DECIMAL(12, 2) AS amount,
       printf('%.2f', arg_max(least(score, 99.9), arrival_no))::DECIMAL(5, 2) AS risk_score,
       'Payment above threshold 1000.0' AS reason, arg_min(event_timestamp, arrival_no) AS event_timestamp,
       min(arrival_ts) AS created_at, max(arrival_ts) AS updated_at
FROM (
    SELECT *, TRY_CAST(texts['amount'] AS DOUBLE) AS unrounded,
           least(unrounded / 1000 * 50, 90) + if(texts['payment_method'] IN ('PAYPAL', 'NET_BANKING'), 10, 0) AS score
    FROM alertable_messages
)
WHERE topic = 'payments_events' AND v['amount'] IS NOT NULL AND unrounded >= 1000
GROUP BY event_id
