-- Customers by first purchase month, and how many of them buy in each later month.
WITH act AS (SELECT DISTINCT customer_id, date_trunc('month', sale_date) AS month FROM processed_sales),
first AS (SELECT customer_id, min(month) AS cohort_month FROM act GROUP BY 1),
c AS (
    SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS active_customers
    FROM act JOIN first USING (customer_id) GROUP BY 1, 2
)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month, c.months_since, c.active_customers, s.active_customers AS cohort_size,
       c.active_customers / s.active_customers AS retention
FROM c JOIN c s ON s.cohort_month = c.cohort_month AND s.months_since = 0
