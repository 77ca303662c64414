-- The age of the newest log row at three clocks.
-- uses: raw_log
SELECT *, ((epoch_us(checked_at) - epoch_us(max_loaded_at)) * 0.000001)::DECIMAL(18, 6) AS age_seconds,
       CASE WHEN age_seconds <= 600 THEN 'pass' WHEN age_seconds <= 1800 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT TIMESTAMP '2024-02-26 18:00:00' + to_minutes(unnest([5, 15, 45])) AS checked_at,
           max(ingestion_ts) AS max_loaded_at
    FROM raw_log
)
