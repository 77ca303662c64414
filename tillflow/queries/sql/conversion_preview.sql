-- The first ten customers' conversion rates.
-- uses: conversion_rate
SELECT (row_number() OVER (ORDER BY user_id))::INTEGER AS row_no, * FROM conversion_rate QUALIFY row_no <= 10
