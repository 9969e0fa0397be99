-- Labels with NULLs replaced by their defaults.
SELECT DISTINCT ingest_seq, transaction_id,
       coalesce(product_name, 'Unknown Product') AS product_name,
       coalesce(category, 'Other') AS category,
       coalesce(customer_id, 'CUST-00000') AS customer_id,
       coalesce(region, 'Unknown') AS region
FROM sales_feed
