-- Feed names that match no catalogue name exactly, and the catalogue name they match after trim, lower case and NFC.
WITH f AS (SELECT DISTINCT ingest_seq, product_name FROM sales_feed WHERE product_name IS NOT NULL),
u AS (SELECT product_name, count(*) AS rows FROM f WHERE product_name NOT IN (SELECT product_name FROM catalogue) GROUP BY 1),
c AS (SELECT nfc_normalize(lower(trim(product_name))) AS k, min(product_name) AS matched_name FROM (SELECT DISTINCT product_name FROM catalogue) GROUP BY 1)
SELECT u.product_name, rows, matched_name IS NOT NULL AS fixable, matched_name
FROM u LEFT JOIN c ON nfc_normalize(lower(trim(u.product_name))) = c.k
