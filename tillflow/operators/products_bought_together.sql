-- Pairs of products in one customer's basket of a day, with their lift over chance.
WITH basket AS (
    SELECT DISTINCT customer_id, sale_date, product_name
    FROM processed_sales
    WHERE customer_id <> 'CUST-00000' AND product_name <> 'Unknown Product'
), total AS (
    SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, sale_date FROM basket)
), single AS (
    SELECT product_name, count(*) AS n FROM basket GROUP BY product_name
), pair AS (
    SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS n
    FROM basket a
    JOIN basket b ON a.customer_id = b.customer_id AND a.sale_date = b.sale_date AND a.product_name < b.product_name
    GROUP BY ALL
)
SELECT product_a, product_b, a.n AS baskets_a, b.n AS baskets_b, pair.n AS baskets_both,
       CAST(pair.n AS DOUBLE) * total.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pair
JOIN single a ON a.product_name = product_a
JOIN single b ON b.product_name = product_b
CROSS JOIN total
