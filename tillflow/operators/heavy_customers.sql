-- Customers with at least 1% of the loaded rows.
WITH c AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS rev FROM processed_sales GROUP BY 1),
     t AS (SELECT sum(n) AS rows, sum(rev) AS rev FROM c)
SELECT customer_id, n AS transactions, n / t.rows AS share, CAST(c.rev AS DOUBLE) / CAST(t.rev AS DOUBLE) AS revenue_share
FROM c, t WHERE n >= 0.01 * t.rows
