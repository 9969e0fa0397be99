"""Revenue as it was known at earlier times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.dates import utc_date
from tillflow.operators.cleaning import positive_filter, validity_filter, with_parsed_values


def revenue_as_known(feed: DataFrame) -> DataFrame:
    """Revenue of every sale month as known at the end of every month (UTC) with arrivals.

    At each month end, the newest arrival of an id so far counts, by the rules of
    `clean_sales`. The feed is cleaned once: of each id and month of arrival only the
    newest row is kept, which says what that month changed. Those changes, added up by
    month, are a few thousand rows, from which the totals follow.
    """
    month = F.trunc(utc_date("created_at"), "month")
    months = feed.select(month.alias("known_month")).distinct()

    parsed = with_parsed_values(feed.where(F.col("transaction_id").isNotNull())).where(positive_filter())
    valid = validity_filter()
    state = F.struct(
        "ingest_seq",
        F.when(valid, F.trunc("d", "month")).alias("sale_month"),
        F.when(valid, F.col("total_amount")).alias("total"),
    )
    newest = parsed.groupBy("transaction_id", month.alias("known_month")).agg(F.max_by(state, "ingest_seq").alias("own"))

    # An arrival of a later month may have a lower number than what is known already.
    by_id = Window.partitionBy("transaction_id").orderBy("known_month")
    so_far = newest.select("transaction_id", "known_month", F.max("own").over(by_id).alias("now"))
    steps = so_far.select("known_month", "now", F.lag("now").over(by_id).alias("before")).where(
        F.col("before").isNull() | (F.col("before.ingest_seq") != F.col("now.ingest_seq"))
    )
    signed = F.array(
        F.struct(F.col("now.sale_month").alias("sale_month"), F.col("now.total").alias("total"), F.lit(1).alias("sales")),
        F.struct(F.col("before.sale_month").alias("sale_month"), (-F.col("before.total")).alias("total"), F.lit(-1).alias("sales")),
    )
    changes = (
        steps.select("known_month", F.inline(signed))
        .where(F.col("sale_month").isNotNull())
        .groupBy("known_month", "sale_month")
        .agg(F.sum("total").alias("total"), F.sum("sales").alias("sales"))
    )

    # Every month end from now on, with the changes of its own month, if any.
    every = changes.select("sale_month").distinct().crossJoin(F.broadcast(months))
    by_sale_month = Window.partitionBy("sale_month").orderBy("known_month")
    change = F.coalesce("total", F.lit(0)).cast("decimal(28,2)")
    return (
        every.join(changes, ["known_month", "sale_month"], "left")
        .select(
            "known_month",
            "sale_month",
            F.sum("total").over(by_sale_month).cast("decimal(28,2)").alias("total_sales"),
            F.sum("sales").over(by_sale_month).alias("transaction_count"),
            change.alias("change"),
        )
        .where("transaction_count > 0")
    )
