-- Hourly revenue from the last state of each payment message.
-- uses: accepted_messages
SELECT date_trunc('hour', event_timestamp) AS hour_start, v['currency'] AS currency, count(*) AS payments,
       sum(v['amount']::DECIMAL(12, 2))::DECIMAL(22, 2) AS revenue
FROM (
    SELECT * FROM accepted_messages
    WHERE topic = 'payments_events'
    QUALIFY row_number() OVER (PARTITION BY v['payment_id'] ORDER BY event_timestamp DESC, arrival_no DESC) = 1
)
WHERE v['payment_status'] = 'SUCCESS'
GROUP BY ALL
