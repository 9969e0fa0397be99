-- Region x day revenue over the default window.
SELECT region, sale_date, CAST(sum(total_amount) AS DECIMAL(28, 2)) AS total_sales, count(*) AS transaction_count
FROM processed_sales WHERE sale_date >= DATE '2025-05-31'
GROUP BY region, sale_date
