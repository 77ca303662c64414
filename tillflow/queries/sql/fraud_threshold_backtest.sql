-- Every threshold against every payment.
-- uses: staged_payments
WITH payments AS (
    SELECT max(amount) AS amount, bool_or(is_fraud) AS fraud
    FROM staged_payments LEFT JOIN payment_reviews USING (payment_id)
    WHERE payment_id IS NOT NULL
    GROUP BY payment_id
), thresholds AS (
    SELECT amount AS threshold FROM payments UNION SELECT 1000::DECIMAL(12, 2)
)
SELECT threshold, count(*) FILTER (amount >= threshold) AS alerts,
       count(*) FILTER (amount >= threshold AND fraud) AS true_alerts,
       count(*) FILTER (amount >= threshold AND NOT fraud) AS false_alerts,
       count(*) FILTER (amount < threshold AND fraud) AS missed_frauds,
       coalesce(sum(amount) FILTER (amount < threshold AND fraud), 0)::DECIMAL(22, 2) AS missed_amount,
       true_alerts / nullif(true_alerts + false_alerts, 0) AS alert_precision,
       true_alerts / nullif(true_alerts + missed_frauds, 0) AS fraud_recall
FROM thresholds LEFT JOIN payments ON true
GROUP BY threshold
