-- One summary row per sale date: exact sums, average rounded half away from
-- zero, leading category and region with ties to the smallest label.
WITH cat AS (
    SELECT sale_date, category, sum(total_amount) AS s FROM processed_sales GROUP BY ALL
), reg AS (
    SELECT sale_date, region, sum(total_amount) AS s FROM processed_sales GROUP BY ALL
), top_cat AS (
    SELECT sale_date, category AS top_category FROM cat
    QUALIFY row_number() OVER (PARTITION BY sale_date ORDER BY s DESC, category ASC) = 1
), top_reg AS (
    SELECT sale_date, region AS top_region FROM reg
    QUALIFY row_number() OVER (PARTITION BY sale_date ORDER BY s DESC, region ASC) = 1
), totals AS (
    SELECT sale_date, CAST(sum(total_amount) AS DECIMAL(28, 2)) AS total_sales,
           CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS transaction_count,
           CAST(sum(CAST(total_amount * 100 AS BIGINT)) AS BIGINT) AS cents
    FROM processed_sales GROUP BY sale_date
)
SELECT t.sale_date AS summary_date, total_sales, total_quantity, transaction_count,
       CAST(CAST((2 * cents + transaction_count) // (2 * transaction_count) AS DECIMAL(28, 0)) / 100 AS DECIMAL(28, 2)) AS average_transaction_value,
       top_category, top_region
FROM totals t JOIN top_cat USING (sale_date) JOIN top_reg USING (sale_date)
