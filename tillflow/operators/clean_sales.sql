-- Cleaned sales: parse, drop non-positive quantity/price, newest per id,
-- fill label defaults, drop non-positive totals and rows without id or date.
WITH parsed AS (
    SELECT *,
           TRY_CAST(regexp_extract(quantity, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS qd,
           TRY_CAST(regexp_extract(unit_price, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS pd
    FROM sales_feed
), typed AS (
    SELECT ingest_seq, transaction_id, product_name, category,
           coalesce(CASE WHEN isfinite(qd) THEN TRY_CAST(trunc(qd) AS BIGINT) END, 1) AS quantity,
           coalesce(CASE WHEN isfinite(pd) THEN pd END, 0.0) AS unit_price,
           CASE WHEN regexp_full_match(substr(sale_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(substr(sale_date, 1, 10) AS DATE) END AS sale_date,
           sale_time, customer_id, region
    FROM parsed
), positive AS (
    SELECT *,
           CAST(CAST(round_even(CAST(quantity AS DOUBLE) * unit_price * CAST(100 AS DOUBLE), 0) AS DECIMAL(18, 0)) / 100 AS DECIMAL(18, 2)) AS total_amount
    FROM typed
    WHERE quantity > 0 AND unit_price > 0 AND transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq DESC) = 1
)
SELECT ingest_seq, transaction_id,
       coalesce(product_name, 'Unknown Product') AS product_name,
       coalesce(category, 'Other') AS category,
       quantity, unit_price, total_amount, sale_date, sale_time,
       coalesce(customer_id, 'CUST-00000') AS customer_id,
       coalesce(region, 'Unknown') AS region
FROM positive
WHERE total_amount > 0 AND sale_date IS NOT NULL
