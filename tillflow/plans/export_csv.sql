-- The exported table reads back as the loaded sales, unchanged.
SELECT * FROM processed_sales
