-- Punctuality and transit times per carrier and week.
-- uses: silver_shipping
SELECT coalesce(carrier, 'UNKNOWN') AS carrier, date_trunc('week', shipped_timestamp)::DATE AS ship_week,
       count(*) AS shipments, count(transit) AS delivered,
       count(transit) FILTER (delivered_timestamp::DATE <= estimated_delivery_date) AS on_time,
       count(*) FILTER (shipping_status IS DISTINCT FROM 'DELIVERED' AND estimated_delivery_date < DATE '2024-02-26')
           AS overdue,
       list(transit ORDER BY transit NULLS LAST)[(delivered + 1) // 2] AS median_hours,
       list(transit ORDER BY transit NULLS LAST)[(9 * delivered + 9) // 10] AS p90_hours
FROM (
    SELECT *, CASE WHEN shipping_status = 'DELIVERED' AND delivered_timestamp >= shipped_timestamp
                   THEN (epoch_us(delivered_timestamp) - epoch_us(shipped_timestamp)) / 3600000000 END AS transit
    FROM silver_shipping
    WHERE shipped_timestamp IS NOT NULL
)
GROUP BY 1, 2
