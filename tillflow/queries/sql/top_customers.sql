-- The ten most valuable customers under both orderings of those who never paid.
-- uses: customer_lifetime_value
SELECT * FROM (
    SELECT 'nulls_first' AS ordering,
           (row_number() OVER (ORDER BY lifetime_value DESC NULLS FIRST, user_id))::INTEGER AS row_no, *
    FROM customer_lifetime_value
    UNION ALL
    SELECT 'nulls_last', (row_number() OVER (ORDER BY lifetime_value DESC NULLS LAST, user_id))::INTEGER, *
    FROM customer_lifetime_value
)
WHERE row_no <= 10
