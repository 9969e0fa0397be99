-- Arrivals whose id is not stored on any date; NULL ids are kept.
SELECT DISTINCT f.* FROM sales_feed f
WHERE NOT EXISTS (SELECT 1 FROM processed_sales p WHERE p.transaction_id = f.transaction_id)
