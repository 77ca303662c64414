-- Pairs of different accounts of which one paid for the other's order, in both directions.
-- uses: fact_payments, fact_orders
WITH pairs AS (
    SELECT paid.user_id AS one, placed.user_id AS other
    FROM fact_payments AS paid JOIN fact_orders AS placed USING (order_id)
    WHERE one != other AND 'USR-0000' NOT IN (one, other)
)
SELECT one, other FROM pairs UNION SELECT other, one FROM pairs
