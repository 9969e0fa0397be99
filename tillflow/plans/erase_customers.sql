-- Rows of the marketplace account, in whatever spelling, in the raw feed and the loaded sales.
SELECT 'sales_feed' AS table_name, count(*) FILTER (lower(trim(customer_id)) = 'cust-50500') AS rows_erased, count(*) AS rows_total FROM sales_feed
UNION ALL
SELECT 'processed_sales', count(*) FILTER (lower(trim(customer_id)) = 'cust-50500'), count(*) FROM processed_sales
