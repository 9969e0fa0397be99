-- Per-customer purchases, revenue, units, first and last date and distinct products.
SELECT customer_id, count(*) AS transactions, CAST(sum(total_amount) AS DECIMAL(28, 2)) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, min(sale_date) AS first_date, max(sale_date) AS last_date,
       count(DISTINCT (product_name, category)) AS distinct_products
FROM processed_sales GROUP BY customer_id
