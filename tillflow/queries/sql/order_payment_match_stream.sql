-- Each placed order with its first successful payment within half an hour.
-- uses: accepted_messages
WITH placed AS (
    SELECT v['order_id'] AS order_id, min(event_timestamp) AS placed_at
    FROM accepted_messages
    WHERE v['order_status'] = 'PLACED'
    GROUP BY ALL
), paid AS (
    SELECT v['order_id'] AS paid_order, v['payment_id'] AS payment_id, event_timestamp AS paid_at,
           v['amount']::DECIMAL(12, 2) AS amount, arrival_no
    FROM accepted_messages
    WHERE v['payment_status'] = 'SUCCESS'
)
SELECT order_id, placed_at, paid_at IS NOT NULL AS paid_in_time, payment_id, paid_at, amount
FROM placed LEFT JOIN paid ON paid_order = order_id AND paid_at BETWEEN placed_at AND placed_at + INTERVAL 30 MINUTE
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY paid_at, arrival_no) = 1
