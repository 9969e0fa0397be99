-- Each category's share of the default window's revenue.
WITH c AS (
    SELECT category, CAST(sum(total_amount) AS DECIMAL(28, 2)) AS total_sales
    FROM processed_sales WHERE sale_date >= DATE '2025-05-31' GROUP BY category
)
SELECT category, total_sales,
       CASE WHEN sum(total_sales) OVER () <> 0
            THEN CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER () AS DOUBLE) END AS share
FROM c
