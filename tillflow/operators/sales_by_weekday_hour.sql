-- Revenue, count and units by ISO weekday and hour.
SELECT CAST(isodow(sale_date) AS INTEGER) AS weekday, CAST(substr(sale_time, 1, 2) AS INTEGER) AS hour,
       CAST(sum(total_amount) AS DECIMAL(28, 2)) AS total_sales, count(*) AS transaction_count, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM processed_sales WHERE regexp_full_match(sale_time, '([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}')
GROUP BY 1, 2
