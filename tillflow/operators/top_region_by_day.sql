-- Leading region per day, ties to the smallest label.
SELECT sale_date, region AS top_region, CAST(s AS DECIMAL(28, 2)) AS region_sales
FROM (SELECT sale_date, region, sum(total_amount) AS s FROM processed_sales GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY sale_date ORDER BY s DESC, region) = 1
