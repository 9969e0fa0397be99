"""Where tables live: a warehouse folder of Parquet tables, and CSV export."""
