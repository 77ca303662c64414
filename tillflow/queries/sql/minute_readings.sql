-- The monitor's readings without their ids, whose values are open.
-- uses: declared_fields, letters, daily_revenue
WITH arrivals AS (
    SELECT date_trunc('minute', timezone('UTC', arrival_ts)) AS minute, topic
    FROM topic_messages
    WHERE topic = 'dlq_events' OR topic IN (SELECT topic FROM declared_fields)
), failures AS (
    SELECT minute FROM arrivals WHERE topic = 'dlq_events'
    UNION ALL SELECT date_trunc('minute', event_timestamp) FROM letters
), wide AS (
    SELECT start + INTERVAL 1 MINUTE AS metric_timestamp,
           (SELECT count(*) FROM arrivals WHERE minute = start) AS events_processed_per_minute,
           (SELECT greatest(600 - count(*), 0) FROM arrivals WHERE minute = start) AS lag_monitoring_simulation,
           (SELECT count(*) FROM failures WHERE minute::DATE = start::DATE AND minute <= start) AS failed_events,
           (SELECT coalesce(sum(revenue), 0) FROM daily_revenue) AS total_revenue
    FROM (SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS start FROM arrivals)
)
SELECT metric_name, metric_timestamp, metric_value::DECIMAL(18, 2) AS metric_value
FROM wide UNPIVOT (
    metric_value FOR metric_name
        IN (events_processed_per_minute, lag_monitoring_simulation, failed_events, total_revenue)
)
