-- Ten best-selling (product, category) pairs over the default window.
WITH p AS (
    SELECT product_name, category, CAST(sum(total_amount) AS DECIMAL(28, 2)) AS total_sales,
           CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS transaction_count,
           CAST(CAST((2 * CAST(sum(CAST(total_amount * 100 AS BIGINT)) AS BIGINT) + count(*)) // (2 * count(*)) AS DECIMAL(28, 0)) / 100 AS DECIMAL(28, 2)) AS avg_price
    FROM processed_sales WHERE sale_date >= DATE '2025-05-31'
    GROUP BY product_name, category
)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, product_name, category) AS INTEGER) AS rank,
       product_name, category, total_sales, total_quantity, transaction_count, avg_price
FROM p
QUALIFY rank <= 10
