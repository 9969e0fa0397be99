-- Revenue per region over the default window.
SELECT region, CAST(sum(total_amount) AS DECIMAL(28, 2)) AS total_sales
FROM processed_sales WHERE sale_date >= DATE '2025-05-31' GROUP BY region
