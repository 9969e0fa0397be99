-- The raw rows of 2025-06-30, one per arrival.
SELECT DISTINCT ingest_seq, transaction_id, product_name, category, quantity, unit_price, sale_date, sale_time, customer_id, region
FROM sales_feed WHERE substr(sale_date, 1, 10) = '2025-06-30'
