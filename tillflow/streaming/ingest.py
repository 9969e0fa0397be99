"""Continuous ingestion of the feed into the raw table, with per-date counts.

Each micro-batch:
1. keeps the rows the raw table accepts (every business column present, a
   real sale date) and, per id, the first arrival in the batch;
2. finds those whose id the raw table does not hold yet;
3. counts them together with the stored rows of every date the batch touched,
   and replaces those dates' rows of `ingest_counts`;
4. appends them to the raw table.
The raw table is the state: a replayed batch finds its ids stored and appends
nothing, and its counts are recomputed from what is stored, so they survive
restarts without double counting. As the counts come before the append, the
rows just written are not read back. No watermark is involved, so no row is
dropped for being late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.dates import utc_date
from tillflow.plans import etl
from tillflow.sources.warehouse import Warehouse, distinct_dates
from tillflow.streaming.arrivals import ROWS_PER_BATCH, process_arrivals

# A row is late when it arrived more than this many days after its sale date.
LATE_AFTER_DAYS = 1


def ingest_counts_for(raw: DataFrame) -> DataFrame:
    """Accepted rows, late rows and the highest ingest_seq per date of `raw`."""
    rows = raw
    late = F.datediff(utc_date("created_at"), F.col("sale_date")) > LATE_AFTER_DAYS
    return rows.groupBy("sale_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("accepted"),
        F.count(F.when(late, True)).cast("bigint").alias("late"),
        F.max("ingest_seq").alias("last_seq"),
    )


def append_new_raw(wh: Warehouse, candidates: DataFrame, stored: DataFrame | None = None) -> None:
    """Append the (persisted) candidates whose id the raw table does not hold yet.

    `stored` gives those of their ids that it holds, if the caller has looked them up.
    Spark drops what was persisted from a table when that is written to, so a caller
    that persists `stored` makes its other uses of it first."""
    if stored is None:
        candidates.count()  # once they are stored, Spark knows their size
        stored = etl.stored_ids(wh, "raw_sales", candidates)
    wh.write("raw_sales", candidates.join(stored, "transaction_id", "left_anti"))


def ingest_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Apply one micro-batch to the raw table and refresh the touched dates' counts."""
    candidates = etl.ingest_candidates(batch).persist()
    stored = None
    try:
        candidates.count()  # once they are stored, Spark knows their size
        stored = etl.stored_ids(wh, "raw_sales", candidates).persist()
        dates = distinct_dates(candidates, "sale_date")
        if dates:
            new = candidates.join(stored, "transaction_id", "left_anti")
            counts = ingest_counts_for(wh.table_for_dates("raw_sales", dates).unionByName(new))
            wh.write("ingest_counts", counts.select("accepted", "late", "last_seq", "sale_date"), mode="overwrite", dynamic=True)
        append_new_raw(wh, candidates, stored)
    finally:
        if stored is not None:
            stored.unpersist()
        candidates.unpersist()


def start_ingest_stream(wh: Warehouse, feed: DataFrame, checkpoint: str, available_now: bool = True, interval: str = "60 seconds") -> StreamingQuery:
    """Start the ingest stream; with available_now it stops once the feed is consumed."""
    wh.create_if_absent("raw_sales")
    wh.create_if_absent("ingest_counts")

    def process(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(wh, batch)

    writer = feed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def catch_up(wh: Warehouse, feed: DataFrame, checkpoint: str, rows_per_batch: int = ROWS_PER_BATCH) -> None:
    """Ingest a stored feed, about `rows_per_batch` rows at a time in order of arrival."""
    wh.create_if_absent("raw_sales")
    wh.create_if_absent("ingest_counts")
    process_arrivals(wh.spark, feed, lambda batch: ingest_batch(wh, batch), checkpoint, rows_per_batch)
