-- The ten newest readings.
SELECT (row_number() OVER (ORDER BY metric_timestamp DESC, metric_name, metric_id))::INTEGER AS row_no,
       * REPLACE (timezone('UTC', metric_timestamp) AS metric_timestamp, timezone('UTC', created_at) AS created_at)
FROM stored_metrics
QUALIFY row_no <= 10
