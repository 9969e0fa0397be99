-- Stored summaries against a fresh computation: missing, orphan, match or stale.
WITH c AS {summary_by_date}
SELECT coalesce(s.summary_date, c.summary_date) AS summary_date,
       s.total_sales AS stored_total_sales, c.total_sales AS computed_total_sales,
       s.transaction_count AS stored_count, c.transaction_count AS computed_count,
       CASE WHEN s.summary_date IS NULL THEN 'missing' WHEN c.summary_date IS NULL THEN 'orphan'
            WHEN s.total_sales IS NOT DISTINCT FROM c.total_sales AND s.total_quantity IS NOT DISTINCT FROM c.total_quantity
             AND s.transaction_count IS NOT DISTINCT FROM c.transaction_count
             AND s.average_transaction_value IS NOT DISTINCT FROM c.average_transaction_value
             AND s.top_category IS NOT DISTINCT FROM c.top_category AND s.top_region IS NOT DISTINCT FROM c.top_region
            THEN 'match' ELSE 'stale' END AS status
FROM daily_summary s FULL JOIN c ON s.summary_date = c.summary_date
