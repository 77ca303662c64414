-- Runs of consecutive low readings, found as the difference of two row numbers.
-- uses: stock_readings
WITH numbered AS (
    SELECT *, row_number() OVER shelf AS reading_no, lead(event_timestamp) OVER shelf AS next_at
    FROM stock_readings
    WINDOW shelf AS (PARTITION BY product_id, warehouse_id
        ORDER BY event_timestamp, ingestion_ts, event_id, ingestion_date)
), low AS (
    SELECT *, reading_no - row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY reading_no) AS run
    FROM numbered
    WHERE stock_level <= 15
)
SELECT product_id, warehouse_id,
       (row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY run))::INTEGER AS episode_no,
       min(event_timestamp) AS started_at, last(next_at ORDER BY reading_no) AS recovered_at, count(*) AS readings,
       min(stock_level) AS lowest_level
FROM low
GROUP BY product_id, warehouse_id, run
