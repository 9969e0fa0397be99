-- The shared day x category x region aggregate.
SELECT sale_date, category, region, CAST(sum(total_amount) AS DECIMAL(28, 2)) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS transaction_count
FROM processed_sales GROUP BY sale_date, category, region
