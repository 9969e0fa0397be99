-- Rows written per dashboard data set for 2025-06-30 and the 30-day window.
SELECT 'kpi_report' AS report_name, count(*) AS row_count FROM {kpi_report}
UNION ALL SELECT 'sales_by_category', count(*) FROM {sales_by_category}
UNION ALL SELECT 'sales_by_region', count(*) FROM {sales_by_region}
UNION ALL SELECT 'top_products', count(*) FROM {top_products}
UNION ALL SELECT 'sales_time_series', count(*) FROM {sales_time_series}
UNION ALL SELECT 'category_share', count(*) FROM {category_share}
