-- Current payments of the orders in the fact.
-- uses: silver_payments, fact_orders
SELECT payment_id, order_id, user_id, payment_timestamp::DATE AS payment_date, amount, payment_method, payment_status
FROM silver_payments SEMI JOIN fact_orders USING (order_id)
