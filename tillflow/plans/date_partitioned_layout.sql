-- Rows and exact revenue per stored sale date.
SELECT sale_date, count(*) AS row_count, CAST(sum(total_amount) AS DECIMAL(28, 2)) AS total_amount
FROM processed_sales GROUP BY sale_date
