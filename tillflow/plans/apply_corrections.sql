-- Loaded sales whose newest cleaned arrival came later and differs, before and after.
WITH arrived AS (
    SELECT c.*, f.created_at
    FROM {clean_sales} c JOIN (SELECT DISTINCT ingest_seq, created_at FROM sales_feed) f USING (ingest_seq)
    WHERE c.sale_time IS NOT NULL
)
SELECT p.transaction_id, p.sale_date AS old_sale_date, a.sale_date AS new_sale_date,
       p.total_amount AS old_total_amount, a.total_amount AS new_total_amount
FROM processed_sales p JOIN arrived a USING (transaction_id)
WHERE a.created_at > p.processed_at
  AND (a.product_name, a.category, a.quantity, a.unit_price, a.total_amount, a.sale_date, a.sale_time, a.customer_id, a.region)
   <> (p.product_name, p.category, p.quantity, p.unit_price, p.total_amount, p.sale_date, p.sale_time, p.customer_id, p.region)
