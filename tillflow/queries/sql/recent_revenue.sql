-- The ten latest days with revenue.
-- uses: daily_revenue
SELECT (row_number() OVER (ORDER BY date_day DESC))::INTEGER AS row_no, * FROM daily_revenue QUALIFY row_no <= 10
