-- After setup next to the stored tables: an empty raw table and the stored row counts.
SELECT 'raw_sales' AS table_name, CAST(0 AS BIGINT) AS row_count
UNION ALL SELECT 'processed_sales', count(*) FROM processed_sales
UNION ALL SELECT 'daily_summary', count(*) FROM daily_summary
UNION ALL SELECT 'etl_run_log', count(*) FROM etl_run_log
