-- The watch cut at each topic's arrivals; the pieces longer than ten minutes.
-- uses: messages, declared_fields
WITH arrivals AS (
    SELECT DISTINCT topic, arrival_ts FROM messages WHERE topic IN (SELECT topic FROM declared_fields)
), cuts AS (
    SELECT topic, moment, bool_or(delivered) AS delivered
    FROM (
        SELECT topic, arrival_ts AS moment, true AS delivered FROM arrivals
        UNION ALL
        SELECT topic, unnest((SELECT [min(arrival_ts), max(arrival_ts)] FROM arrivals)), false FROM declared_fields
    )
    GROUP BY ALL
)
SELECT topic, lag(moment) OVER (PARTITION BY topic ORDER BY moment) AS silent_from,
       CASE WHEN delivered THEN moment END AS resumed_at, epoch_us(moment) - epoch_us(silent_from) AS silent_micros,
       CASE WHEN silent_micros > 1800000000 THEN 'error' ELSE 'warn' END AS status
FROM cuts
QUALIFY silent_micros > 600000000
