-- Daily revenue over the default window; days without sales are absent.
SELECT sale_date AS date, CAST(sum(total_amount) AS DECIMAL(28, 2)) AS total_sales,
       count(*) AS transaction_count, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM processed_sales WHERE sale_date >= DATE '2025-05-31'
GROUP BY sale_date
