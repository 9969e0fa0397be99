-- The exported feed reads back as delivered, copies and dirty values included.
SELECT * FROM sales_feed
