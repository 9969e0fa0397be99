-- Labels of loaded sales in the catalogue's spelling, where exactly one label differs only in case, white space or Unicode form.
WITH canonical AS (
    SELECT DISTINCT 'product' AS kind, product_name AS label FROM catalogue
    UNION SELECT 'category', category FROM catalogue
    UNION SELECT 'region', unnest(['North', 'South', 'East', 'West', 'Central'])
), alike AS (
    SELECT kind, lower(nfc_normalize(trim(label))) AS folded, min(label) AS label FROM canonical GROUP BY ALL HAVING count(*) = 1
), spelled AS (
    SELECT s.*,
           CASE WHEN EXISTS (SELECT 1 FROM canonical c WHERE c.kind = 'product' AND c.label = s.product_name) THEN s.product_name ELSE coalesce(p.label, s.product_name) END AS product,
           CASE WHEN EXISTS (SELECT 1 FROM canonical c WHERE c.kind = 'category' AND c.label = s.category) THEN s.category ELSE coalesce(k.label, s.category) END AS kind_of,
           CASE WHEN EXISTS (SELECT 1 FROM canonical c WHERE c.kind = 'region' AND c.label = s.region) THEN s.region ELSE coalesce(r.label, s.region) END AS place
    FROM processed_sales s
    LEFT JOIN alike p ON p.kind = 'product' AND p.folded = lower(nfc_normalize(trim(s.product_name)))
    LEFT JOIN alike k ON k.kind = 'category' AND k.folded = lower(nfc_normalize(trim(s.category)))
    LEFT JOIN alike r ON r.kind = 'region' AND r.folded = lower(nfc_normalize(trim(s.region)))
), single AS (
    SELECT product_name, min(category) AS category FROM catalogue GROUP BY product_name HAVING count(DISTINCT category) = 1
), repaired AS (
    SELECT s.*, CASE WHEN s.kind_of = 'Other' THEN coalesce(o.category, s.kind_of) ELSE s.kind_of END AS own_category
    FROM spelled s LEFT JOIN single o ON o.product_name = s.product
)
SELECT transaction_id, product AS product_name, own_category AS category, place AS region,
       (product, own_category, place) <> (product_name, category, region) AS changed
FROM repaired
