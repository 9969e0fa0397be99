-- Cleaned sales by day, with the newest arrival of each id.
SELECT sale_date, CAST(sum(total_amount) AS DECIMAL(28, 2)) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS transaction_count
FROM {clean_sales} GROUP BY sale_date
