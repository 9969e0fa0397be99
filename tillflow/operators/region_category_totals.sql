-- Region x category revenue over the default window with the share of the region.
WITH c AS (
    SELECT region, category, CAST(sum(total_amount) AS DECIMAL(28, 2)) AS total_sales, count(*) AS transaction_count
    FROM processed_sales WHERE sale_date >= DATE '2025-05-31' GROUP BY region, category
)
SELECT region, category, total_sales, transaction_count,
       CASE WHEN sum(total_sales) OVER (PARTITION BY region) <> 0
            THEN CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER (PARTITION BY region) AS DOUBLE) END AS share_of_region
FROM c
