-- The earliest of each set of copies.
-- uses: raw_log
SELECT event_id, ingestion_date, topic_name, event_timestamp, ingestion_ts, count(*) OVER same AS copies,
       max(ingestion_date) OVER same AS last_ingestion_date
FROM raw_log
WINDOW same AS (PARTITION BY event_id, topic_name, payload)
QUALIFY ingestion_date = min(ingestion_date) OVER same
