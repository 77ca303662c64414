-- The readable events of users_events, typed.
-- uses: readable_events
SELECT event_timestamp, ingestion_ts, event_id, ingestion_date,
       v['user_id'] AS user_id,
       v['email'] AS email,
       v['full_name'] AS full_name,
       v['city'] AS city,
       v['country'] AS country,
       v['signup_ts']::TIMESTAMP AS signup_ts,
       coalesce(v['is_active'], 'false')::BOOLEAN AS is_active
FROM readable_events
WHERE topic_name = 'users_events'
