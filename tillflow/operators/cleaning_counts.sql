-- Extracted (every delivered row), kept and removed rows per parsed sale date.
WITH ex AS (
    SELECT CASE WHEN regexp_full_match(substr(sale_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(substr(sale_date, 1, 10) AS DATE) END AS sale_date, count(*) AS extracted
    FROM sales_feed GROUP BY 1
), kept AS (
    SELECT sale_date, count(*) AS kept FROM {clean_sales} GROUP BY 1
)
SELECT ex.sale_date, ex.extracted, coalesce(kept.kept, 0) AS kept, ex.extracted - coalesce(kept.kept, 0) AS removed
FROM ex LEFT JOIN kept ON ex.sale_date IS NOT DISTINCT FROM kept.sale_date
