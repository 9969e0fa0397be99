-- Revenue, sales and units per month and category, with growth over the previous calendar month.
WITH m AS (
    SELECT date_trunc('month', sale_date) AS month, category, CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue,
           count(*) AS transaction_count, CAST(sum(quantity) AS BIGINT) AS total_quantity
    FROM processed_sales GROUP BY 1, 2
)
SELECT CAST(a.month AS DATE) AS month, a.category, a.revenue, a.transaction_count, a.total_quantity,
       CASE WHEN b.revenue <> 0 THEN CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1 END AS growth
FROM m a LEFT JOIN m b ON b.category = a.category AND b.month = a.month - INTERVAL 1 MONTH
