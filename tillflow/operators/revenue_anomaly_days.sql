-- Days whose revenue is more than 3 population standard deviations from the previous 28 days' mean (zeros included).
WITH bounds AS (SELECT min(sale_date) AS d0, max(sale_date) AS d1 FROM processed_sales),
cal AS (SELECT CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS sale_date FROM bounds),
daily AS (SELECT sale_date, sum(total_amount) AS revenue FROM processed_sales GROUP BY 1),
series AS (SELECT cal.sale_date, d.revenue, coalesce(CAST(d.revenue AS DOUBLE), 0.0) AS y FROM cal LEFT JOIN daily d USING (sale_date)),
w AS (
    SELECT *, avg(y) OVER prev AS baseline_mean, stddev_pop(y) OVER prev AS baseline_std
    FROM series WINDOW prev AS (ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT w.sale_date, CAST(revenue AS DOUBLE) AS revenue, baseline_mean, baseline_std,
       CASE WHEN baseline_std <> 0 THEN (y - baseline_mean) / baseline_std END AS z_score,
       coalesce(abs((y - baseline_mean) / nullif(baseline_std, 0)) > 3, false) AS is_anomaly
FROM w, bounds WHERE revenue IS NOT NULL AND w.sale_date - d0 >= 28
