-- The top products as display text.
SELECT rank, product_name, category,
       '$' || format('{:,.2f}', total_sales) AS total_sales_text,
       format('{:,}', total_quantity) AS qty_sold_text,
       format('{:,}', transaction_count) AS transactions_text,
       '$' || format('{:,.2f}', avg_price) AS avg_price_text
FROM {top_products}
