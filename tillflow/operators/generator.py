"""Synthetic sale records for load tests and demos.

Rows are created on the executors from `spark.range`. Every random choice is a
hash of (seed, row number, field tag), so the same parameters give the same
rows whatever the number of partitions, and another seed gives other rows.
The product is picked by joining a drawn index with the numbered catalogue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Regions a generated sale is booked to.
REGIONS = ["North", "South", "East", "West", "Central"]

# Transaction ids: 'TXN-' and 10 characters from 0-9 and A-Z.
ID_LENGTH = 10
ID_SPACE = 36**ID_LENGTH

# Sale price: list price times a factor drawn uniformly from [0.85, 1.15].
PRICE_LOW, PRICE_HIGH = 0.85, 1.15
PRICE_STEPS = 1_000_000

# Sale times: whole minutes from 08:00 to 22:59; quantities from 1 to 10.
FIRST_HOUR, HOURS = 8, 15
MAX_QUANTITY = 10


def _draw(seed: int, tag: str, n: int) -> Column:
    """A uniform integer in [0, n) for the current row, from (seed, id, tag)."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), F.col("id"), F.lit(tag)), F.lit(int(n)))


def generate_sales(
    catalogue: DataFrame, count: int = 100, as_of: date = date(2025, 6, 30), seed: int = 0, first_seq: int = 1
) -> DataFrame:
    """`count` raw sale records dated as_of, numbered first_seq, first_seq+1, ..."""
    if int(count) < 0:
        raise ValueError(f"count must be non-negative, got {count!r}")
    spark = catalogue.sparkSession
    products = catalogue.select("product_name", "category", "base_price").distinct()
    n_products = products.count()
    if n_products == 0:
        raise ValueError("the catalogue is empty")
    numbered = products.select(
        "*", (F.row_number().over(Window.orderBy("category", "product_name", "base_price")) - 1).alias("_pick")
    )
    rows = spark.range(int(first_seq), int(first_seq) + int(count)).select(
        F.col("id"),
        _draw(seed, "product", n_products).alias("_pick"),
        F.concat(F.lit("TXN-"), F.lpad(F.conv(_draw(seed, "id", ID_SPACE).cast("string"), 10, 36), ID_LENGTH, "0")).alias("transaction_id"),
        (_draw(seed, "quantity", MAX_QUANTITY) + 1).cast("string").alias("quantity"),
        (F.lit(PRICE_LOW) + F.lit(PRICE_HIGH - PRICE_LOW) * _draw(seed, "price", PRICE_STEPS + 1) / PRICE_STEPS).alias("_factor"),
        F.format_string("%02d:%02d:00", _draw(seed, "hour", HOURS) + FIRST_HOUR, _draw(seed, "minute", 60)).alias("sale_time"),
        F.format_string("CUST-%d", _draw(seed, "customer", 90000) + 10000).alias("customer_id"),
        F.element_at(F.array(*[F.lit(r) for r in REGIONS]), (_draw(seed, "region", len(REGIONS)) + 1).cast("int")).alias("region"),
    )
    return rows.join(numbered, "_pick").select(
        F.col("id").alias("ingest_seq"),
        "transaction_id",
        "product_name",
        "category",
        "quantity",
        F.format_string("%.2f", F.rint(F.col("base_price") * F.col("_factor") * 100) / 100).alias("unit_price"),
        F.lit(as_of.isoformat()).alias("sale_date"),
        "sale_time",
        "customer_id",
        "region",
    )
