-- Each calendar day's revenue with its trailing seven-day total and mean.
WITH d AS (SELECT sale_date, sum(total_amount) AS revenue, count(*) AS n FROM processed_sales GROUP BY 1),
     cal AS (SELECT CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE) AS sale_date FROM processed_sales),
     full_days AS (SELECT cal.sale_date, coalesce(d.revenue, 0) AS revenue, coalesce(d.n, 0) AS n FROM cal LEFT JOIN d USING (sale_date))
SELECT a.sale_date, CAST(a.revenue AS DECIMAL(28, 2)) AS revenue, CAST(a.n AS BIGINT) AS transaction_count,
       CAST(sum(b.revenue) AS DECIMAL(28, 2)) AS revenue_7d,
       CAST(round(CAST(sum(b.revenue) AS DECIMAL(28, 2)) / 7, 2) AS DECIMAL(28, 2)) AS avg_7d
FROM full_days a JOIN full_days b ON b.sale_date BETWEEN a.sale_date - 6 AND a.sale_date
GROUP BY a.sale_date, a.revenue, a.n
