-- Landed, late and rejected events per day and topic.
-- uses: raw_log, letters
WITH events AS (
    SELECT ingestion_date AS date_day, topic_name AS topic, NULL AS reason,
           ingestion_ts > event_timestamp + INTERVAL 30 MINUTE AS is_late
    FROM raw_log
    UNION ALL SELECT event_timestamp::DATE, source_topic, failure_reason, NULL FROM (SELECT DISTINCT * FROM letters)
)
SELECT date_day, topic, count(is_late) AS landed, count(*) FILTER (is_late) AS late, count(reason) AS rejected,
       count(*) FILTER (starts_with(reason, 'schema_validation:')) AS schema_rejects,
       ((20000 * rejected + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS reject_pct,
       first(reason ORDER BY frequency DESC, reason) AS top_reason
FROM (SELECT *, count(reason) OVER (PARTITION BY date_day, topic, reason) AS frequency FROM events)
GROUP BY date_day, topic
