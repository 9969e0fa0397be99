-- Leading category per day, ties to the smallest label.
SELECT sale_date, category AS top_category, CAST(s AS DECIMAL(28, 2)) AS category_sales
FROM (SELECT sale_date, category, sum(total_amount) AS s FROM processed_sales GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY sale_date ORDER BY s DESC, category) = 1
