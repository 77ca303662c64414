-- The periods in which a user's profile stayed the same.
-- uses: staged_users
WITH instants AS (
    SELECT user_id, email, full_name, city, country, is_active, event_timestamp AS valid_from
    FROM staged_users
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, event_timestamp ORDER BY ingestion_ts DESC, event_id DESC, ingestion_date DESC
    ) = 1
), changes AS (
    SELECT * FROM instants
    QUALIFY json_array(email, full_name, city, country, is_active)::VARCHAR IS DISTINCT FROM
        lag(json_array(email, full_name, city, country, is_active)::VARCHAR)
            OVER (PARTITION BY user_id ORDER BY valid_from)
)
SELECT user_id, (row_number() OVER history)::INTEGER AS version_no, * EXCLUDE (user_id),
       lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY user_id ORDER BY valid_from)
