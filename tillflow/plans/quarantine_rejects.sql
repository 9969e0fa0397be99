-- Rejected arrivals with the first rule that rejects them.
WITH t AS (
    SELECT DISTINCT f.*,
           coalesce(CASE WHEN isfinite(q) THEN TRY_CAST(trunc(q) AS BIGINT) END, 1) AS qv,
           coalesce(CASE WHEN isfinite(p) THEN p END, 0.0) AS pv,
           CASE WHEN regexp_full_match(substr(sale_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(substr(sale_date, 1, 10) AS DATE) END AS d
    FROM (SELECT *, TRY_CAST(regexp_extract(quantity, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS q,
                    TRY_CAST(regexp_extract(unit_price, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS p
          FROM sales_feed) f
), w AS (
    SELECT *, max(CASE WHEN qv > 0 AND pv > 0 THEN ingest_seq END) OVER (PARTITION BY transaction_id) AS newest,
           round_even(CAST(qv AS DOUBLE) * pv * CAST(100 AS DOUBLE), 0) AS cents
    FROM t
), r AS (
    SELECT ingest_seq, transaction_id, quantity, unit_price, sale_date,
           CASE WHEN NOT (qv > 0 AND pv > 0) THEN 'bad_quantity_or_price'
                WHEN ingest_seq < newest THEN 'superseded'
                WHEN NOT (cents > 0 AND transaction_id IS NOT NULL AND d IS NOT NULL) THEN 'invalid'
                WHEN sale_time IS NULL THEN 'missing_field'
                WHEN transaction_id IN (SELECT transaction_id FROM processed_sales) THEN 'already_loaded' END AS reason
    FROM w
)
SELECT * FROM r WHERE reason IS NOT NULL
