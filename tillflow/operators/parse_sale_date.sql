-- Date text to a date: the first ten characters as a real yyyy-MM-dd date, else NULL.
SELECT DISTINCT ingest_seq, sale_date AS date_text,
       CASE WHEN regexp_full_match(substr(sale_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(substr(sale_date, 1, 10) AS DATE) END AS sale_date
FROM sales_feed
