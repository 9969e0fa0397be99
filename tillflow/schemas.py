"""Fixed schemas of the warehouse tables.

Every read passes one of these explicitly, so a malformed file fails loudly
instead of being silently re-typed by inference.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "STRING": StringType(),
    "DATE": DateType(),
    "INT": IntegerType(),
    "BINARY": BinaryType(),
    "TIMESTAMP": TimestampType(),
    "DOUBLE": DoubleType(),
    "DECIMAL(18,2)": DecimalType(18, 2),
    "DECIMAL(28,2)": DecimalType(28, 2),
}


def _schema(ddl: str) -> StructType:
    """A StructType from 'name TYPE, ...' using the few types the tables need."""
    fields = []
    for part in ddl.split(", "):
        name, type_name = part.split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

FEED = _schema(
    "ingest_seq BIGINT, transaction_id STRING, product_name STRING, category STRING, "
    "quantity STRING, unit_price STRING, sale_date STRING, sale_time STRING, "
    "customer_id STRING, region STRING, created_at TIMESTAMP"
)

# The raw table as ingestion stores it: the feed's text columns, with the date parsed.
RAW_SALES = _schema(
    "ingest_seq BIGINT, transaction_id STRING, product_name STRING, category STRING, "
    "quantity STRING, unit_price STRING, sale_date DATE, sale_time STRING, "
    "customer_id STRING, region STRING, created_at TIMESTAMP"
)

PROCESSED_SALES = _schema(
    "transaction_id STRING, product_name STRING, category STRING, quantity BIGINT, "
    "unit_price DOUBLE, total_amount DECIMAL(18,2), sale_date DATE, sale_time STRING, "
    "customer_id STRING, region STRING, processed_at TIMESTAMP"
)

DAILY_SUMMARY = _schema(
    "summary_date DATE, total_sales DECIMAL(28,2), total_quantity BIGINT, "
    "transaction_count BIGINT, average_transaction_value DECIMAL(28,2), "
    "top_category STRING, top_region STRING, created_at TIMESTAMP, updated_at TIMESTAMP"
)

ETL_RUN_LOG = _schema(
    "run_id STRING, run_date TIMESTAMP, status STRING, records_processed BIGINT, "
    "records_inserted BIGINT, error_message STRING, duration_seconds DOUBLE"
)

CATALOGUE = _schema("product_name STRING, category STRING, base_price DOUBLE")

# Rows accepted into the raw table per sale date, kept current by the ingest stream.
INGEST_COUNTS = _schema("sale_date DATE, accepted BIGINT, late BIGINT, last_seq BIGINT")

# Per-day totals kept current by the live stream.
LIVE_DAILY_TOTALS = _schema("sale_date DATE, total_sales DECIMAL(28,2), transaction_count BIGINT, total_quantity BIGINT")

# The same with corrections taken in: the totals after a batch of the stream, which `batch` names.
CORRECTED_TOTALS = _schema("sale_date DATE, total_sales DECIMAL(28,2), total_quantity BIGINT, transaction_count BIGINT, batch BIGINT")

# Each batch's newest arrival of every sale, from which those totals come; without values if the
# sale doesn't count. `attempt` names the run of the batch that wrote the row.
NEWEST_ARRIVALS = _schema(
    "transaction_id STRING, ingest_seq BIGINT, sale_date DATE, total_amount DECIMAL(18,2), quantity BIGINT, batch BIGINT, attempt STRING"
)

# Totals of each load by day, category and region and all their subtotals. `level` tells which of
# the three are totalled (a bit each, the region's the lowest).
SALES_CUBE = _schema(
    "level INT, sale_date DATE, category STRING, region STRING, total_sales DECIMAL(28,2), "
    "total_quantity BIGINT, transaction_count BIGINT, largest_sale DECIMAL(18,2), loaded_until TIMESTAMP"
)

# Each day's customers as a sketch, which can be merged with those of other days.
DAILY_CUSTOMERS = _schema("sale_date DATE, customers BINARY")

TABLES: dict[str, StructType] = {
    "sales_feed": FEED,
    "raw_sales": RAW_SALES,
    "processed_sales": PROCESSED_SALES,
    "daily_summary": DAILY_SUMMARY,
    "etl_run_log": ETL_RUN_LOG,
    "catalogue": CATALOGUE,
    "ingest_counts": INGEST_COUNTS,
    "live_daily_totals": LIVE_DAILY_TOTALS,
    "corrected_totals": CORRECTED_TOTALS,
    "newest_arrivals": NEWEST_ARRIVALS,
    "sales_cube": SALES_CUBE,
    "daily_customers": DAILY_CUSTOMERS,
}

# Storage layout: the column each stored table is partitioned by.
PARTITION_COLUMN: dict[str, str] = {
    "raw_sales": "sale_date",
    "processed_sales": "sale_date",
    "daily_summary": "summary_date",
    "ingest_counts": "sale_date",
    "live_daily_totals": "sale_date",
}

# Tables holding one row per partition value: their writes cannot be skewed.
ONE_ROW_PER_PARTITION = {"daily_summary", "ingest_counts", "live_daily_totals"}

# The nine business columns of a sale record, in feed order.
BUSINESS_COLUMNS = [
    "transaction_id", "product_name", "category", "quantity", "unit_price",
    "sale_date", "sale_time", "customer_id", "region",
]

SUMMARY_COLUMNS = [
    "summary_date", "total_sales", "total_quantity", "transaction_count",
    "average_transaction_value", "top_category", "top_region",
]
