"""Incremental ETL: load newly arrived raw rows and keep the summary of every
date they touch current, late dates included.

Each micro-batch passes the ingest rules (first valid arrival of an id wins,
across batches), then cleaning and the load rule, and then the summaries of
the dates its rows carry are rebuilt from all stored sales. One run-log row is
written per batch. Every step is idempotent:
- the rows to clean are the batch's candidates whose id has no other arrival in
  the raw table. Those that an interrupted earlier attempt of the same batch
  appended are among them, so a replay still loads what a crash skipped;
- loaded sales are appended only for ids not yet in processed_sales;
- raw rows are appended only for ids not stored yet, after the load, so that
  one look at the raw table serves both;
- summaries are recomputed from storage and replace whole date partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow import schemas
from tillflow.operators.cleaning import clean_sales, distinct_arrivals
from tillflow.plans import etl
from tillflow.sources.warehouse import Warehouse, distinct_dates
from tillflow.streaming.arrivals import ROWS_PER_BATCH, process_arrivals
from tillflow.streaming.ingest import append_new_raw


def etl_batch(wh: Warehouse, batch: DataFrame) -> etl.RunReport:
    """Ingest, clean, load and summarise one micro-batch, and log it."""
    run_ts = etl.now_utc()
    report = etl.RunReport(run_id=etl.str_uuid(), run_ts=run_ts, status=etl.FAILED)
    started = etl.monotonic()
    batch = batch.persist()
    candidates = etl.ingest_candidates(batch).persist()
    stored = None
    try:
        report.records_processed = distinct_arrivals(batch.select("ingest_seq")).count()
        candidates.count()  # once they are stored, Spark knows their size
        stored = etl.stored_ids(wh, "raw_sales", candidates, ("ingest_seq",)).persist()
        earlier = stored.withColumnRenamed("ingest_seq", "stored_seq")
        winners = (
            candidates.join(earlier, "transaction_id", "left")
            .where(F.col("stored_seq").isNull() | (F.col("stored_seq") == F.col("ingest_seq")))
            .withColumn("sale_date", F.col("sale_date").cast("string"))
        )
        report.records_inserted = etl.load_processed(wh, clean_sales(winners), run_ts, lookup=candidates)
        append_new_raw(wh, candidates, stored)
        etl.upsert_daily_summary(wh, distinct_dates(candidates, "sale_date"), run_ts)
        report.status = etl.SUCCESS if report.records_processed else etl.COMPLETED
        return report
    except Exception as exc:
        report.error_message = f"{type(exc).__name__}: {exc}"
        raise
    finally:
        report.duration_seconds = max(etl.monotonic() - started, 1e-6)
        etl.log_run(wh, report)
        if stored is not None:
            stored.unpersist()
        candidates.unpersist()
        batch.unpersist()


def start_incremental_etl(wh: Warehouse, feed: DataFrame, checkpoint: str, available_now: bool = True, interval: str = "60 seconds") -> StreamingQuery:
    """Start the incremental ETL stream over a feed stream."""
    etl.create_tables(wh)

    def process(batch: DataFrame, batch_id: int) -> None:
        etl_batch(wh, batch)

    writer = feed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def catch_up(wh: Warehouse, feed: DataFrame, checkpoint: str, rows_per_batch: int = ROWS_PER_BATCH) -> None:
    """Run the incremental ETL over a stored feed, about `rows_per_batch` rows at a time in order
    of arrival, until all of it is loaded. Goes on after the last finished batch of the checkpoint."""
    etl.create_tables(wh)
    process_arrivals(wh.spark, feed, lambda batch: etl_batch(wh, batch), checkpoint, rows_per_batch)


def touched_summaries(wh: Warehouse) -> DataFrame:
    """The stored summaries of every date an ingested row carried."""
    dates = wh.table("raw_sales").select(F.col("sale_date").alias("summary_date")).distinct()
    return wh.table("daily_summary").join(dates, "summary_date", "left_semi").select(*schemas.SUMMARY_COLUMNS)
