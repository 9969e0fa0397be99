-- One run over every raw row with a real date: clean together, load new complete rows, summarise each extracted date.
WITH batch AS (
    SELECT * FROM sales_feed
    WHERE regexp_full_match(substr(sale_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(substr(sale_date, 1, 10) AS DATE) IS NOT NULL
),
cleaned AS {clean_sales:batch},
loaded AS (
    SELECT * FROM cleaned c
    WHERE sale_time IS NOT NULL AND NOT EXISTS (SELECT 1 FROM processed_sales p WHERE p.transaction_id = c.transaction_id)
),
after_load AS (
    SELECT transaction_id, product_name, category, quantity, unit_price, total_amount, sale_date, sale_time, customer_id, region FROM processed_sales
    UNION ALL
    SELECT transaction_id, product_name, category, quantity, unit_price, total_amount, sale_date, sale_time, customer_id, region FROM loaded
),
days AS (SELECT DISTINCT CAST(substr(sale_date, 1, 10) AS DATE) AS summary_date FROM batch)
SELECT d.summary_date, s.total_sales, s.total_quantity, coalesce(s.transaction_count, 0) AS transaction_count,
       s.average_transaction_value, coalesce(s.top_category, 'Unknown') AS top_category, coalesce(s.top_region, 'Unknown') AS top_region
FROM days d LEFT JOIN {summary_by_date:after_load} s USING (summary_date)
