-- Least-squares line of each category's daily revenue over the whole calendar span, zeros included.
WITH bounds AS (SELECT min(sale_date) AS d0, max(sale_date) AS d1 FROM processed_sales),
cal AS (SELECT CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS sale_date FROM bounds),
cats AS (SELECT DISTINCT category FROM processed_sales),
daily AS (SELECT category, sale_date, CAST(sum(total_amount) AS DOUBLE) AS y FROM processed_sales GROUP BY ALL),
series AS (
    SELECT c.category, cal.sale_date - b.d0 AS x, coalesce(d.y, 0.0) AS y
    FROM cats c CROSS JOIN cal CROSS JOIN bounds b LEFT JOIN daily d ON d.category = c.category AND d.sale_date = cal.sale_date
)
SELECT category, CAST(count(*) AS INTEGER) AS days, regr_slope(y, x) AS slope_per_day, regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM series GROUP BY category
