-- Quantity text to whole units: a finite number truncated toward zero, else 1.
SELECT DISTINCT ingest_seq, quantity AS quantity_text,
       coalesce(CASE WHEN isfinite(q) THEN TRY_CAST(trunc(q) AS BIGINT) END, 1) AS quantity
FROM (SELECT *, TRY_CAST(regexp_extract(quantity, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS q FROM sales_feed)
