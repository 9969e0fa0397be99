-- Price text to a double: a finite number, else 0.
SELECT DISTINCT ingest_seq, unit_price AS price_text,
       coalesce(CASE WHEN isfinite(p) THEN p END, 0.0) AS unit_price
FROM (SELECT *, TRY_CAST(regexp_extract(unit_price, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS p FROM sales_feed)
