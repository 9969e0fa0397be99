-- Arrivals priced outside 85%-115% of the list price, with half a cent of slack.
WITH f AS (
    SELECT DISTINCT ingest_seq, product_name, category, coalesce(CASE WHEN isfinite(p) THEN p END, 0.0) AS unit_price
    FROM (SELECT *, TRY_CAST(regexp_extract(unit_price, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS p FROM sales_feed)
)
SELECT ingest_seq, f.product_name, f.category, unit_price, base_price, unit_price / base_price AS ratio
FROM f JOIN (SELECT DISTINCT * FROM catalogue) c USING (product_name, category)
WHERE unit_price > 0 AND (unit_price < base_price * 0.85 - 0.005 OR unit_price > base_price * 1.15 + 0.005)
