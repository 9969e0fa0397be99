"""Daily totals of a streamed feed in which the newest arrival of a sale counts.

Each batch
1. appends its newest arrival of every transaction id to the table `newest_arrivals`;
2. finds, for these ids only, the arrivals that counted before;
3. adds what newly counts to the stored totals and takes back what it replaces, on whichever
   date that was.
The totals are replaced as a whole together with the batch's number, and step 2 looks at lower
numbers only, so a batch that is repeated after a restart counts once, wherever it had stopped.
No row is too late to count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.cleaning import positive_filter, validity_filter, with_parsed_values
from tillflow.sources.warehouse import Warehouse

VALUES = ["sale_date", "total_amount", "quantity"]
# A batch with at most this many ids is sent to the stored arrivals, which are then not shuffled.
FEW_IDS = 500_000


def arrivals(feed: DataFrame) -> DataFrame:
    """The arrivals that decide whether and where a sale counts. One that cleaning drops in the
    end has no values: if it is the newest, the sale counts nowhere."""
    parsed = with_parsed_values(feed.where("transaction_id is not null")).where(positive_filter())
    values = [F.when(validity_filter(), F.col(c)).alias(name) for c, name in zip(("d", "total_amount", "q"), VALUES, strict=True)]
    return parsed.select("transaction_id", "ingest_seq", *values)


def newest(rows: DataFrame) -> DataFrame:
    """The newest arrival of each id. Every column has an aggregate of its own, since Spark
    hashes those of plain values but sorts for those of structs."""
    values = [F.max_by(c, "ingest_seq").alias(c) for c in VALUES]
    return rows.groupBy("transaction_id").agg(F.max("ingest_seq").alias("ingest_seq"), *values)


def day_entry(date: Column, amount: Column, quantity: Column, sales: int) -> Column:
    named = {"sale_date": date, "total_sales": amount, "total_quantity": quantity, "transaction_count": F.lit(sales)}
    return F.struct(*[value.alias(name) for name, value in named.items()])


def changes(new: DataFrame, stored: DataFrame | None) -> DataFrame:
    """What the newest arrivals of a batch add to a day and take back from it, given those of
    earlier batches, if any: (sale_date, total_sales, total_quantity, transaction_count), one
    row for each sale that starts or ceases to count."""
    entries = [day_entry(*map(F.col, VALUES), 1)]
    if stored is not None:
        ids = new.select("transaction_id")
        if ids.count() <= FEW_IDS:
            ids = F.broadcast(ids)
        held = newest(stored.join(ids, "transaction_id", "left_semi"))
        held = held.select("transaction_id", *[F.col(c).alias(f"held_{c}") for c in ("ingest_seq", *VALUES)])
        new = new.join(held, "transaction_id", "left").where("held_ingest_seq is null or ingest_seq > held_ingest_seq")
        entries.append(day_entry(F.col("held_sale_date"), -F.col("held_total_amount"), -F.col("held_quantity"), -1))
    return new.select(F.inline(F.array(*entries))).where("sale_date is not null")


def start_corrected_totals(wh: Warehouse, feed: DataFrame, checkpoint: str, available_now: bool = True, interval: str = "60 seconds") -> StreamingQuery:
    """Keep the table `corrected_totals` current with the feed."""
    wh.create_if_absent("newest_arrivals")
    wh.create_if_absent("corrected_totals")

    def process(batch: DataFrame, number: int) -> None:
        stored = wh.table("corrected_totals")
        done = stored.agg(F.max("batch")).first()[0]
        if done is not None and done >= number:
            return
        attempt = uuid.uuid4().hex  # an earlier one may have stopped after its rows were written
        wh.write("newest_arrivals", newest(batch).withColumns({"batch": F.lit(number).cast("bigint"), "attempt": F.lit(attempt)}))
        every = wh.table("newest_arrivals")
        new, before = every.where(F.col("attempt") == attempt), every.where(F.col("batch") < number)
        added = changes(new, before if number else None)
        columns = added.columns
        sums = [F.sum(c).cast(stored.schema[c].dataType).alias(c) for c in columns[1:]]
        wh.replace("corrected_totals", stored.select(*columns).union(added).groupBy("sale_date").agg(*sums).withColumn("batch", F.lit(number).cast("bigint")))
        wh.drop_replaced("corrected_totals")

    writer = arrivals(feed).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def corrected_totals(wh: Warehouse) -> DataFrame:
    """The totals of every date that has sales."""
    return wh.table("corrected_totals").where("transaction_count > 0").drop("batch")
