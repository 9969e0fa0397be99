-- Revenue of each sale month from the rows that had arrived by the end of each month with arrivals.
WITH months AS (
    SELECT known_month, lag(known_month) OVER (ORDER BY known_month) AS previous
    FROM (SELECT DISTINCT CAST(date_trunc('month', created_at) AS DATE) AS known_month FROM sales_feed)
), arrival AS (
    SELECT DISTINCT ingest_seq, transaction_id, created_at FROM sales_feed WHERE transaction_id IS NOT NULL
), known AS (
    SELECT known_month, previous, total_amount, parsed.sale_date
    FROM months
    JOIN arrival ON created_at < known_month + INTERVAL 1 MONTH
    JOIN {derive_total_amount} AS priced USING (ingest_seq)
    JOIN {parse_sale_date} AS parsed USING (ingest_seq)
    QUALIFY row_number() OVER (PARTITION BY known_month, transaction_id ORDER BY ingest_seq DESC) = 1
), total AS (
    SELECT known_month, previous, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
           sum(total_amount) AS total_sales, count(*) AS transaction_count
    FROM known
    WHERE total_amount > 0 AND sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT t.known_month, t.sale_month, CAST(t.total_sales AS DECIMAL(28, 2)) AS total_sales, t.transaction_count,
       CAST(t.total_sales - coalesce(p.total_sales, 0) AS DECIMAL(28, 2)) AS change
FROM total t
LEFT JOIN total p ON p.known_month = t.previous AND p.sale_month = t.sale_month
