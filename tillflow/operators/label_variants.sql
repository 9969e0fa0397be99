-- Category and region spellings that fold (trim, lower case, NFC) onto exactly one canonical label.
WITH f AS (SELECT DISTINCT ingest_seq, category, region FROM sales_feed),
v AS (
    SELECT 'category' AS column_name, category AS raw_value FROM f WHERE category IS NOT NULL
    UNION ALL SELECT 'region', region FROM f WHERE region IS NOT NULL
),
canon AS (
    SELECT DISTINCT 'category' AS column_name, category AS label FROM catalogue
    UNION SELECT 'region', unnest(['North', 'South', 'East', 'West', 'Central'])
),
folded AS (
    SELECT column_name, nfc_normalize(lower(trim(label))) AS k, min(label) AS canonical_value
    FROM canon GROUP BY 1, 2 HAVING count(*) = 1
)
SELECT v.column_name, v.raw_value, canonical_value, count(*) AS rows
FROM v JOIN folded f ON f.column_name = v.column_name AND f.k = nfc_normalize(lower(trim(v.raw_value)))
WHERE (v.column_name, v.raw_value) NOT IN (SELECT column_name, label FROM canon)
GROUP BY 1, 2, 3
