-- Headline figures of 2025-06-30 as display text.
SELECT summary_date,
       coalesce('$' || format('{:,.2f}', total_sales), 'N/A') AS total_sales_text,
       coalesce(format('{:,}', transaction_count), 'N/A') AS transactions_text,
       coalesce('$' || format('{:,.2f}', average_transaction_value), 'N/A') AS average_text,
       coalesce(format('{:,}', total_quantity), 'N/A') AS quantity_text,
       coalesce(nullif(top_category, ''), 'N/A') AS top_category,
       coalesce(nullif(top_region, ''), 'N/A') AS top_region
FROM daily_summary WHERE summary_date = DATE '2025-06-30'
