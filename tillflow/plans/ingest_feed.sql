-- Rows the raw table accepts: every business column present, a real date, first valid arrival per id.
SELECT ingest_seq, transaction_id, product_name, category, quantity, unit_price,
       CAST(substr(sale_date, 1, 10) AS DATE) AS sale_date, sale_time, customer_id, region, created_at
FROM sales_feed
WHERE transaction_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL AND quantity IS NOT NULL
  AND unit_price IS NOT NULL AND sale_date IS NOT NULL AND sale_time IS NOT NULL AND customer_id IS NOT NULL AND region IS NOT NULL
  AND regexp_full_match(substr(sale_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(substr(sale_date, 1, 10) AS DATE) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq) = 1
