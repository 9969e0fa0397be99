SELECT date_trunc('month', sale_date)::DATE AS month, category, band,
       [25, 50, 100, 250, 500][band - 1]::DECIMAL(18,2) AS band_from,
       [25, 50, 100, 250, 500][band]::DECIMAL(18,2) AS band_to,
       count(*) AS transaction_count, sum(total_amount)::DECIMAL(28,2) AS total_sales,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY date_trunc('month', sale_date), category) AS share
FROM (SELECT *, 1 + (total_amount >= 25)::INT + (total_amount >= 50)::INT + (total_amount >= 100)::INT
               + (total_amount >= 250)::INT + (total_amount >= 500)::INT AS band
      FROM processed_sales)
GROUP BY date_trunc('month', sale_date), category, band
