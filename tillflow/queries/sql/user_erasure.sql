-- The closed accounts, with how many log rows, stored rows and dead letters each has.
-- uses: readable_events, document_values, letters
WITH stated AS (
    SELECT v['user_id'] AS user_id,
           last(v['is_active'] ORDER BY event_timestamp, ingestion_ts, event_id, ingestion_date) AS is_active
    FROM readable_events
    WHERE topic_name = 'users_events' AND v['user_id'] IS NOT NULL
    GROUP BY ALL
), closed AS (
    SELECT user_id FROM stated WHERE is_active = 'false'
    UNION ALL SELECT user_id FROM stored_users WHERE NOT is_active AND user_id NOT IN (SELECT user_id FROM stated)
), logged AS (
    SELECT v['user_id'] AS user_id FROM raw_log JOIN document_values USING (doc) WHERE topic_name = 'users_events'
), named AS (
    SELECT unnest(list_distinct(regexp_extract_all(payload, '[A-Za-z0-9-]+'))) AS user_id
    FROM letters
    WHERE source_topic = 'users_events'
)
SELECT user_id,
       (SELECT count(*) FROM logged WHERE logged.user_id = closed.user_id) AS log_rows,
       (SELECT count(*) FROM stored_users WHERE stored_users.user_id = closed.user_id) AS stored_rows,
       (SELECT count(*) FROM named WHERE named.user_id = closed.user_id) AS letters
FROM closed
