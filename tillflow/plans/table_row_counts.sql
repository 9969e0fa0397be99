-- Rows held by each table.
SELECT 'sales_feed' AS table_name, count(*) AS row_count FROM sales_feed
UNION ALL SELECT 'processed_sales', count(*) FROM processed_sales
UNION ALL SELECT 'daily_summary', count(*) FROM daily_summary
UNION ALL SELECT 'etl_run_log', count(*) FROM etl_run_log
UNION ALL SELECT 'catalogue', count(*) FROM catalogue
