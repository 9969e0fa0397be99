-- Arrivals, late arrivals (more than one day after the sale date, UTC) and the largest lag per sale date.
WITH f AS (
    SELECT DISTINCT ingest_seq,
           CASE WHEN regexp_full_match(substr(sale_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(substr(sale_date, 1, 10) AS DATE) END AS sale_date,
           CAST(timezone('UTC', created_at) AS DATE) AS arrived
    FROM sales_feed
)
SELECT sale_date, count(*) AS arrived, count(*) FILTER (WHERE arrived - sale_date > 1) AS late,
       CAST(max(arrived - sale_date) AS INTEGER) AS max_lag_days
FROM f WHERE sale_date IS NOT NULL GROUP BY sale_date
