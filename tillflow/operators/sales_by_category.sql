-- Category x day revenue over the default window (2025-06-30 minus 30 days, open-ended).
SELECT category, sale_date, CAST(sum(total_amount) AS DECIMAL(28, 2)) AS total_sales,
       count(*) AS transaction_count, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM processed_sales WHERE sale_date >= DATE '2025-05-31'
GROUP BY category, sale_date
