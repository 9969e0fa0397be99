-- All stored and newly loaded sales by day, category and region, with every subtotal.
WITH loaded AS (
    SELECT * FROM {clean_sales} c
    WHERE sale_time IS NOT NULL AND NOT EXISTS (SELECT 1 FROM processed_sales p WHERE p.transaction_id = c.transaction_id)
), sales AS (
    SELECT sale_date, category, region, total_amount, quantity FROM processed_sales
    UNION ALL SELECT sale_date, category, region, total_amount, quantity FROM loaded
)
SELECT sale_date, category, region, CAST(sum(total_amount) AS DECIMAL(28, 2)) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS transaction_count, max(total_amount) AS largest_sale
FROM sales GROUP BY CUBE (sale_date, category, region)
