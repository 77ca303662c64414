-- The days within 365 of the last run.
SELECT strftime(date_day, '%Y%m%d')::INTEGER AS date_sk, date_day, isodow(date_day)::INTEGER AS day_of_week,
       month(date_day)::INTEGER AS month, quarter(date_day)::INTEGER AS quarter, year(date_day)::INTEGER AS year,
       isodow(date_day) > 5 AS is_weekend
FROM (SELECT DATE '2024-02-26' + range::INTEGER AS date_day FROM range(-365, 366))
