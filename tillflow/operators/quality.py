"""Health checks of the raw feed against itself, the loaded sales and the catalogue.

Each check reduces the feed to distinct arrivals (copies of one ingest_seq
count once) and aggregates with map-side partial aggregation, so a value that
holds a large share of the rows (a marketplace customer, a common product) is
combined inside each task before anything is shuffled. Joins with the
catalogue are left to Spark: it broadcasts the catalogue only when its measured
size is below the broadcast threshold and falls back to a shuffle join above it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillflow.functions.dates import utc_date
from tillflow.functions.parsing import coerce_quantity, coerce_unit_price, parse_sale_date
from tillflow.functions.text import folded
from tillflow.operators.cleaning import distinct_arrivals

# The regions a sale may be booked to, as the tills write them.
CANONICAL_REGIONS = ["North", "South", "East", "West", "Central"]

# Columns compared between arrivals of one transaction id.
COMPARED_COLUMNS = ["product_name", "category", "quantity", "unit_price", "sale_date", "sale_time", "customer_id", "region"]

# Allowed price band around the list price: 15% either way, plus half a cent.
PRICE_BAND = 0.15
PRICE_SLACK = 0.005


def feed_column_profile(feed: DataFrame) -> DataFrame:
    """Per feed column: rows, NULLs, empty strings and distinct non-NULL values.

    The arrivals are unpivoted into (column, value) pairs and counted per pair
    first, so even the id columns reduce to one row per value before the final
    per-column aggregate. Values are compared as exact text; timestamps by
    their microsecond value.
    """
    rows = distinct_arrivals(feed)
    fields = rows.schema.fields

    def as_text(f):
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            return c
        if f.dataType.typeName() == "timestamp":
            return F.unix_micros(c).cast("string")
        return c.cast("string")

    pairs = rows.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        as_text(f).alias("value"),
                        F.lit(isinstance(f.dataType, StringType)).alias("is_text"),
                    )
                    for f in fields
                ]
            )
        ).alias("p")
    ).select("p.*")
    per_value = pairs.groupBy("column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("is_text") & (F.col("value") == ""), F.col("n"))), F.lit(0)).cast("bigint").alias("empties"),
        F.count("value").cast("bigint").alias("distinct_values"),
    )


def unknown_product_names(feed: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Feed product names that match no catalogue name exactly, with the
    catalogue name they would match after trimming, lower-casing and NFC."""
    names = distinct_arrivals(feed.select("ingest_seq", "product_name")).where(F.col("product_name").isNotNull())
    known = catalogue.select("product_name").distinct()
    unknown = names.join(known, "product_name", "left_anti").groupBy("product_name").agg(F.count(F.lit(1)).alias("rows"))
    folded_known = known.select(folded("product_name").alias("_fold"), F.col("product_name").alias("_name")).groupBy("_fold").agg(
        F.min("_name").alias("matched_name")
    )
    return (
        unknown.withColumn("_fold", folded("product_name"))
        .join(folded_known, "_fold", "left")
        .select(
            "product_name",
            F.col("rows").cast("bigint").alias("rows"),
            F.col("matched_name").isNotNull().alias("fixable"),
            "matched_name",
        )
    )


def category_mismatch(feed: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(product, category) pairs of the feed whose category the catalogue does
    not list for that product, with the categories it does list."""
    rows = distinct_arrivals(feed.select("ingest_seq", "product_name", "category")).where(
        F.col("category").isNotNull() & F.col("product_name").isNotNull()
    )
    pairs = catalogue.select("product_name", "category").distinct()
    listed = pairs.groupBy("product_name").agg(
        F.concat_ws("|", F.array_sort(F.collect_set("category"))).alias("catalogue_categories")
    )
    return (
        rows.join(pairs, ["product_name", "category"], "left_anti")
        .groupBy("product_name", "category")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .join(listed, "product_name")
        .select("product_name", "category", "rows", "catalogue_categories")
    )


def price_out_of_band(feed: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Arrivals priced outside list price x (1 -/+ 15%), with half a cent of slack."""
    rows = distinct_arrivals(feed.select("ingest_seq", "product_name", "category", "unit_price")).select(
        "ingest_seq", "product_name", "category", coerce_unit_price("unit_price").alias("unit_price")
    )
    prices = catalogue.select("product_name", "category", "base_price").dropDuplicates(["product_name", "category"])
    low = F.col("base_price") * (1 - PRICE_BAND) - PRICE_SLACK
    high = F.col("base_price") * (1 + PRICE_BAND) + PRICE_SLACK
    return (
        rows.where(F.col("unit_price") > 0)
        .join(prices, ["product_name", "category"])
        .where((F.col("unit_price") < low) | (F.col("unit_price") > high))
        .select("ingest_seq", "product_name", "category", "unit_price", "base_price", (F.col("unit_price") / F.col("base_price")).alias("ratio"))
    )


def label_variants(feed: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Raw category and region spellings that differ from exactly one canonical
    label only by case, surrounding white space or Unicode composition."""
    spark = feed.sparkSession
    rows = distinct_arrivals(feed.select("ingest_seq", "category", "region"))
    values = rows.select(
        F.explode(
            F.array(
                F.struct(F.lit("category").alias("column_name"), F.col("category").alias("raw_value")),
                F.struct(F.lit("region").alias("column_name"), F.col("region").alias("raw_value")),
            )
        ).alias("v")
    ).select("v.*").where(F.col("raw_value").isNotNull())
    counts = values.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    regions = spark.createDataFrame([(r,) for r in CANONICAL_REGIONS], "canonical_value string").select(
        F.lit("region").alias("column_name"), "canonical_value"
    )
    categories = catalogue.select(F.lit("category").alias("column_name"), F.col("category").alias("canonical_value"))
    canonical = regions.unionByName(categories).distinct()
    by_fold = (
        canonical.withColumn("_fold", folded("canonical_value"))
        .groupBy("column_name", "_fold")
        .agg(F.count(F.lit(1)).alias("_labels"), F.min("canonical_value").alias("canonical_value"))
        .where(F.col("_labels") == 1)
        .drop("_labels")
    )
    return (
        counts.join(canonical.withColumnRenamed("canonical_value", "raw_value"), ["column_name", "raw_value"], "left_anti")
        .withColumn("_fold", folded("raw_value"))
        .join(by_fold, ["column_name", "_fold"])
        .select("column_name", "raw_value", "canonical_value", "rows")
    )


def duplicate_transactions(feed: DataFrame) -> DataFrame:
    """Ids with two or more distinct arrivals, and whether the arrivals disagree
    on any business column (NULL counting as a value of its own)."""
    rows = distinct_arrivals(feed).where(F.col("transaction_id").isNotNull())
    aggs = [
        F.count(F.lit(1)).alias("arrivals"),
        F.min("ingest_seq").alias("first_seq"),
        F.max("ingest_seq").alias("last_seq"),
    ]
    for c in COMPARED_COLUMNS:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}")]
    grouped = rows.groupBy("transaction_id").agg(*aggs).where(F.col("arrivals") >= 2)
    differ = F.lit(False)
    for c in COMPARED_COLUMNS:
        mixed_nulls = (F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("arrivals"))
        differ = differ | mixed_nulls | F.coalesce(F.col(f"_min_{c}") != F.col(f"_max_{c}"), F.lit(False))
    return grouped.select(
        "transaction_id", F.col("arrivals").cast("bigint").alias("arrivals"), "first_seq", "last_seq", differ.alias("values_differ")
    )


def late_arrivals(feed: DataFrame, lag_days: int = 1) -> DataFrame:
    """Per parsed sale date: arrivals, those more than lag_days late by the UTC
    arrival date, and the largest lag."""
    rows = distinct_arrivals(feed.select("ingest_seq", "sale_date", "created_at")).select(
        parse_sale_date("sale_date").alias("sale_date"), utc_date("created_at").alias("_arrived")
    )
    lag = F.datediff(F.col("_arrived"), F.col("sale_date"))
    return (
        rows.where(F.col("sale_date").isNotNull())
        .withColumn("_lag", lag)
        .groupBy("sale_date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("arrived"),
            F.count(F.when(F.col("_lag") > int(lag_days), True)).cast("bigint").alias("late"),
            F.max("_lag").cast("int").alias("max_lag_days"),
        )
    )


def unseen_transactions(feed: DataFrame, processed: DataFrame) -> DataFrame:
    """Arrivals whose id is not stored among loaded sales on any date.

    A NULL id matches nothing, so such rows are kept; they bypass the join,
    which would otherwise hash all of them into one partition.
    """
    rows = distinct_arrivals(feed)
    stored = processed.select("transaction_id")
    with_id = rows.where(F.col("transaction_id").isNotNull()).join(stored, "transaction_id", "left_anti")
    return with_id.select(*feed.columns).unionByName(rows.where(F.col("transaction_id").isNull()).select(*feed.columns))


def ids_already_loaded(feed: DataFrame, processed: DataFrame) -> DataFrame:
    """Arrivals whose id is already loaded, with the stored and the fed values."""
    stored = processed.select(
        "transaction_id",
        F.col("sale_date").alias("stored_date"),
        F.col("quantity").alias("stored_quantity"),
        F.col("unit_price").alias("stored_unit_price"),
    )
    rows = distinct_arrivals(feed.select("ingest_seq", "transaction_id", "quantity", "unit_price", "sale_date")).select(
        "ingest_seq",
        "transaction_id",
        parse_sale_date("sale_date").alias("feed_date"),
        coerce_quantity("quantity").alias("feed_quantity"),
        coerce_unit_price("unit_price").alias("feed_unit_price"),
    )
    same = (
        (F.col("feed_date") == F.col("stored_date"))
        & (F.col("feed_quantity") == F.col("stored_quantity"))
        & (F.col("feed_unit_price") == F.col("stored_unit_price"))
    )
    return rows.join(stored, "transaction_id").select(
        "ingest_seq", "transaction_id", "stored_date", "feed_date", "stored_quantity", "feed_quantity",
        "stored_unit_price", "feed_unit_price", F.coalesce(same, F.lit(False)).alias("same_sale"),
    )


def extract_daily_batch(feed: DataFrame, as_of: date, max_rows: int | None = None, ordered: bool = True) -> DataFrame:
    """One day's raw rows (a time part after the date allowed), newest first,
    optionally only the max_rows newest.

    The date test is a prefix match, which Parquet can evaluate against row
    group statistics, so most of the feed is skipped without being decoded.
    """
    day = F.col("sale_date").startswith(as_of.isoformat())
    cols = ["ingest_seq", "transaction_id", "product_name", "category", "quantity", "unit_price", "sale_date", "sale_time", "customer_id", "region"]
    rows = distinct_arrivals(feed.where(day).select(*cols))
    if max_rows is not None:
        if int(max_rows) < 0:
            raise ValueError(f"max_rows must be non-negative, got {max_rows!r}")
        rows = rows.orderBy(F.desc("ingest_seq")).limit(int(max_rows))
    return rows.orderBy(F.desc("ingest_seq")) if ordered else rows
