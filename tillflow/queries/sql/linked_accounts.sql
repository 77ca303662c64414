-- Groups of linked accounts, from the full transitive closure.
-- uses: silver_users, silver_orders, silver_payments, payment_links
WITH RECURSIVE accounts AS (
    SELECT user_id
    FROM (SELECT user_id FROM silver_users UNION SELECT user_id FROM silver_orders
        UNION SELECT user_id FROM silver_payments)
    WHERE user_id != 'USR-0000'
), mailboxes AS (
    SELECT user_id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mailbox
    FROM silver_users SEMI JOIN accounts USING (user_id)
    WHERE contains(email, '@')
), links AS (
    SELECT * FROM payment_links
    UNION SELECT one.user_id, other.user_id FROM mailboxes AS one JOIN mailboxes AS other USING (mailbox)
), reach (user_id, reached) AS (
    SELECT user_id, user_id FROM accounts
    UNION SELECT user_id, other FROM reach JOIN links ON one = reached
)
SELECT user_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id
