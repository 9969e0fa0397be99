-- Distinct catalogue categories.
SELECT DISTINCT category FROM catalogue
