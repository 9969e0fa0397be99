-- Feed (product, category) pairs the catalogue does not list, with its categories for the product.
WITH f AS (SELECT DISTINCT ingest_seq, product_name, category FROM sales_feed WHERE category IS NOT NULL),
     listed AS (SELECT product_name, string_agg(DISTINCT category, '|' ORDER BY category) AS catalogue_categories FROM catalogue GROUP BY 1)
SELECT f.product_name, f.category, count(*) AS rows, catalogue_categories
FROM f JOIN listed USING (product_name)
WHERE NOT EXISTS (SELECT 1 FROM catalogue c WHERE c.product_name = f.product_name AND c.category = f.category)
GROUP BY f.product_name, f.category, catalogue_categories
