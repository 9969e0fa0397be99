-- Totals of 2025-06-30, always one row.
SELECT DATE '2025-06-30' AS summary_date,
       CAST(sum(total_amount) AS DECIMAL(28, 2)) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(*) AS transaction_count,
       CAST(CAST((2 * CAST(sum(CAST(total_amount * 100 AS BIGINT)) AS BIGINT) + count(*)) // nullif(2 * count(*), 0) AS DECIMAL(28, 0)) / 100 AS DECIMAL(28, 2)) AS average_transaction_value
FROM processed_sales WHERE sale_date = DATE '2025-06-30'
