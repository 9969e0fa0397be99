-- Ids that arrived two or more times, and whether the arrivals disagree.
WITH f AS (SELECT DISTINCT * FROM sales_feed WHERE transaction_id IS NOT NULL)
SELECT transaction_id, count(*) AS arrivals, min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq,
       (count(DISTINCT row(product_name)) > 1 OR count(DISTINCT row(category)) > 1 OR count(DISTINCT row(quantity)) > 1
        OR count(DISTINCT row(unit_price)) > 1 OR count(DISTINCT row(sale_date)) > 1 OR count(DISTINCT row(sale_time)) > 1
        OR count(DISTINCT row(customer_id)) > 1 OR count(DISTINCT row(region)) > 1) AS values_differ
FROM f GROUP BY transaction_id HAVING count(*) >= 2
