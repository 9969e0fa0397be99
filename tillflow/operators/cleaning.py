"""Cleaning of raw sale records, in its fixed order.

1. quantity and unit_price are parsed (bad quantity -> 1, bad price -> 0) and the
   sale date is parsed (bad date -> NULL); the line total is derived;
2. rows without positive quantity and price are dropped;
3. per transaction id only the newest arrival (highest ingest_seq) is kept;
4. missing labels get their defaults;
5. rows with a non-positive total, no id or no date are dropped.

The order matters: deduplication runs after step 2 but before step 5, so a
newest arrival whose total rounds to zero removes its id entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.parsing import (
    coerce_quantity,
    coerce_unit_price,
    line_total,
    parse_sale_date,
)

# Values that replace missing labels; empty strings are not missing.
LABEL_DEFAULTS = {
    "product_name": "Unknown Product",
    "category": "Other",
    "region": "Unknown",
    "customer_id": "CUST-00000",
}

CLEAN_COLUMNS = [
    "ingest_seq", "transaction_id", "product_name", "category", "quantity", "unit_price",
    "total_amount", "sale_date", "sale_time", "customer_id", "region",
]


def distinct_arrivals(feed: DataFrame) -> DataFrame:
    """One row per ingest_seq: redelivered copies of an arrival are identical."""
    return feed.dropDuplicates(["ingest_seq"])


def with_parsed_values(raw: DataFrame) -> DataFrame:
    """Typed quantity, unit_price, sale_date and total_amount next to the raw columns.

    The typed columns are named `q`, `p`, `d` and `total_amount` so that the raw
    text stays available for reporting.
    """
    return (
        raw.withColumn("q", coerce_quantity("quantity"))
        .withColumn("p", coerce_unit_price("unit_price"))
        .withColumn("d", parse_sale_date("sale_date"))
        .withColumn("total_amount", line_total("q", "p"))
    )


def positive_filter():
    return (F.col("q") > 0) & (F.col("p") > 0)


def newest_per_key(df: DataFrame, key: str = "transaction_id", order: str = "ingest_seq") -> DataFrame:
    """Keep the row with the highest `order` per `key` (NULL keys form one group).

    A hash-partitioned aggregate with map-side partial aggregation: a key that
    holds a large share of the rows is reduced to one row per task before the
    shuffle, so a hot key cannot overload a single task. The key comes back as
    the grouping column itself, so Spark knows that the result is partitioned by
    it and doesn't shuffle it again for a join or another grouping on the key.
    """
    others = F.struct(*[c for c in df.columns if c != key])
    newest = df.groupBy(key).agg(F.max_by(others, F.col(order)).alias("_row"))
    return newest.select(*[key if c == key else F.col(f"_row.{c}") for c in df.columns])


def oldest_per_key(df: DataFrame, key: str = "transaction_id", order: str = "ingest_seq") -> DataFrame:
    """Keep the row with the lowest `order` per `key`, partitioned as in `newest_per_key`."""
    others = F.struct(*[c for c in df.columns if c != key])
    oldest = df.groupBy(key).agg(F.min_by(others, F.col(order)).alias("_row"))
    return oldest.select(*[key if c == key else F.col(f"_row.{c}") for c in df.columns])


def fill_defaults(df: DataFrame) -> DataFrame:
    """Replace NULL labels by their defaults; other values are left as they are."""
    present = {k: v for k, v in LABEL_DEFAULTS.items() if k in df.columns}
    return df.fillna(present)


def validity_filter():
    """The final validation rule of cleaning, over the typed columns."""
    return (F.col("total_amount") > 0) & F.col("transaction_id").isNotNull() & F.col("d").isNotNull()


def clean_sales(feed: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Typed, deduplicated, validated sales with line totals, one row per id, with the
    `carried` columns of their feed rows.

    Rows without an id are dropped by the last rule whatever deduplication
    picks, so they are removed before the shuffle and never form a hot group.
    """
    parsed = with_parsed_values(feed.where(F.col("transaction_id").isNotNull())).where(positive_filter())
    newest = newest_per_key(
        parsed.select(
            "ingest_seq", "transaction_id", "product_name", "category", "q", "p", "d",
            "total_amount", "sale_time", "customer_id", "region", *carried,
        )
    )
    return (
        fill_defaults(newest)
        .where(validity_filter())
        .select(
            "ingest_seq", "transaction_id", "product_name", "category",
            F.col("q").alias("quantity"), F.col("p").alias("unit_price"), "total_amount",
            F.col("d").alias("sale_date"), "sale_time", "customer_id", "region", *carried,
        )
    )


def quantity_view(feed: DataFrame) -> DataFrame:
    """Raw quantity text and the whole number of units it parses to."""
    return distinct_arrivals(feed.select("ingest_seq", "quantity")).select(
        "ingest_seq", F.col("quantity").alias("quantity_text"), coerce_quantity("quantity").alias("quantity")
    )


def unit_price_view(feed: DataFrame) -> DataFrame:
    """Raw price text and the price it parses to."""
    return distinct_arrivals(feed.select("ingest_seq", "unit_price")).select(
        "ingest_seq", F.col("unit_price").alias("price_text"), coerce_unit_price("unit_price").alias("unit_price")
    )


def sale_date_view(feed: DataFrame) -> DataFrame:
    """Raw date text and the calendar date it names."""
    return distinct_arrivals(feed.select("ingest_seq", "sale_date")).select(
        "ingest_seq", F.col("sale_date").alias("date_text"), parse_sale_date("sale_date").alias("sale_date")
    )


def total_amount_view(feed: DataFrame) -> DataFrame:
    """Line totals of rows with positive quantity and price."""
    return (
        with_parsed_values(distinct_arrivals(feed.select("ingest_seq", "quantity", "unit_price", "sale_date")))
        .where(positive_filter())
        .select("ingest_seq", F.col("q").alias("quantity"), F.col("p").alias("unit_price"), "total_amount")
    )


def dedup_newest(feed: DataFrame) -> DataFrame:
    """The newest raw row per exact transaction id among rows with positive
    quantity and price; raw columns unchanged."""
    raw_cols = feed.columns
    positive = with_parsed_values(feed).where(positive_filter()).select(*raw_cols)
    return newest_per_key(positive)


def defaults_view(feed: DataFrame) -> DataFrame:
    """Labels of each arrival with missing values replaced by the defaults."""
    cols = ["ingest_seq", "transaction_id", "product_name", "category", "customer_id", "region"]
    return fill_defaults(distinct_arrivals(feed.select(*cols)))


def validity_view(feed: DataFrame) -> DataFrame:
    """Whether each arrival passes the final validation rule, before dedup."""
    cols = ["ingest_seq", "transaction_id", "quantity", "unit_price", "sale_date"]
    parsed = with_parsed_values(distinct_arrivals(feed.select(*cols)))
    valid = positive_filter() & validity_filter()
    return parsed.select("ingest_seq", F.coalesce(valid, F.lit(False)).alias("is_valid"))


def quarantine_rejects(feed: DataFrame, processed: DataFrame) -> DataFrame:
    """Every arrival that cleaning or loading rejects, with the first rule that did.

    Reasons, in order: bad_quantity_or_price, superseded (a newer arrival of the
    id passed the first rule; arrivals without an id count as one id),
    invalid, missing_field (NULL sale_time), and already_loaded (the id is
    stored). The newest passing arrival per id comes from a partial aggregate
    joined back on the id. Arrivals without an id, which could be many, are
    joined to their single newest number by a one-row broadcast instead, so
    they never meet in one join partition.
    """
    raw = with_parsed_values(distinct_arrivals(feed))
    passed = positive_filter()
    # A maximum ignores copies, so it is taken over the feed as delivered,
    # without a second deduplication shuffle.
    passing = with_parsed_values(feed.select("ingest_seq", "transaction_id", "quantity", "unit_price", "sale_date")).where(passed)
    newest = passing.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(F.max("ingest_seq").alias("_newest_seq"))
    newest_without_id = passing.where(F.col("transaction_id").isNull()).agg(F.max("ingest_seq").alias("_newest_seq"))
    loaded = processed.select(F.col("transaction_id").alias("_loaded_id")).withColumn("_loaded", F.lit(True))
    with_id = (
        raw.where(F.col("transaction_id").isNotNull())
        .join(newest, "transaction_id", "left")
        .join(loaded, F.col("transaction_id") == F.col("_loaded_id"), "left")
        .drop("_loaded_id")
    )
    without_id = (
        raw.where(F.col("transaction_id").isNull())
        .crossJoin(F.broadcast(newest_without_id))
        .withColumn("_loaded", F.lit(None).cast("boolean"))
    )
    tagged = with_id.unionByName(without_id)
    reason = (
        F.when(~passed, F.lit("bad_quantity_or_price"))
        .when(F.col("ingest_seq") < F.col("_newest_seq"), F.lit("superseded"))
        .when(~F.coalesce(validity_filter(), F.lit(False)), F.lit("invalid"))
        .when(F.col("sale_time").isNull(), F.lit("missing_field"))
        .when(F.col("_loaded").isNotNull(), F.lit("already_loaded"))
    )
    return (
        tagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("ingest_seq", "transaction_id", "quantity", "unit_price", "sale_date", "reason")
    )


def cleaning_counts(feed: DataFrame) -> DataFrame:
    """Rows extracted, kept and removed by cleaning per parsed sale date.

    Every delivered row counts as extracted, copies included. Rows whose date
    does not parse form the row with a NULL sale_date (nothing is kept there).
    """
    extracted = feed.groupBy(parse_sale_date("sale_date").alias("sale_date")).agg(F.count(F.lit(1)).alias("extracted"))
    kept = clean_sales(feed).groupBy("sale_date").agg(F.count(F.lit(1)).alias("kept"))
    joined = extracted.join(kept, extracted["sale_date"].eqNullSafe(kept["sale_date"]), "full")
    return joined.select(
        F.coalesce(extracted["sale_date"], kept["sale_date"]).alias("sale_date"),
        F.coalesce(F.col("extracted"), F.lit(0)).cast("bigint").alias("extracted"),
        F.coalesce(F.col("kept"), F.lit(0)).cast("bigint").alias("kept"),
        (F.coalesce(F.col("extracted"), F.lit(0)) - F.coalesce(F.col("kept"), F.lit(0))).cast("bigint").alias("removed"),
    )
