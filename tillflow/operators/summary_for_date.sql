-- The stored summary row of 2025-06-30.
SELECT * FROM daily_summary WHERE summary_date = DATE '2025-06-30'
