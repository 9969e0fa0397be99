"""End-to-end jobs over a warehouse folder: read-only reports, the ETL runs
that write tables, and the dashboard refresh."""
