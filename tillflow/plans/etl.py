"""The load runs: ingest raw records, load cleaned sales, rebuild day summaries
and log each run.

Every write is idempotent, so a failed run is recovered by running it again:
- raw and processed rows are appended only for ids the table does not hold
  yet (an anti join on the id), so a replay appends nothing;
- the summary of a date is recomputed from all stored sales of that date and
  replaces the stored row through a dynamic partition overwrite, which leaves
  every other date's row untouched;
- the dates to summarise come from the extracted rows, not from the rows a run
  happened to insert, so a rerun after a crash between load and summary still
  rebuilds them.
Fact rows never reach the driver: only counts and the run's status do.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.functions.parsing import parse_sale_date
from tillflow.operators.cleaning import clean_sales, distinct_arrivals, oldest_per_key
from tillflow.operators.quality import extract_daily_batch
from tillflow.operators.summary import summary_for_dates
from tillflow.plans.setup import WAREHOUSE_TABLES, create_tables, table_row_counts
from tillflow.sources.warehouse import Warehouse, distinct_dates

SUCCESS = "SUCCESS"
COMPLETED = "COMPLETED"
FAILED = "FAILED"


def now_utc() -> datetime:
    return datetime.now(timezone.utc)


def str_uuid() -> str:
    return str(uuid.uuid4())


def monotonic() -> float:
    return time.monotonic()


@dataclass
class RunReport:
    """What a run did: the figures its log row records."""

    run_id: str
    run_ts: datetime
    status: str
    records_processed: int | None = None
    records_inserted: int | None = None
    error_message: str | None = None
    duration_seconds: float | None = None


def _written_rows(wh: Warehouse, name: str, rows: DataFrame) -> int:
    """Append rows and return how many were really written."""
    return int(wh.write(name, rows, mode="append", count_rows=True))


# Ingestion into the raw table -----------------------------------------------------


def ingest_candidates(feed: DataFrame) -> DataFrame:
    """Feed rows the raw table accepts, first valid arrival per id.

    A row needs every business column and a sale_date that begins with a real
    yyyy-MM-dd date; copies of one arrival collapse.
    """
    present = F.lit(True)
    for c in schemas.BUSINESS_COLUMNS:
        present = present & F.col(c).isNotNull()
    typed = feed.where(present).withColumn("sale_date", parse_sale_date("sale_date")).where(F.col("sale_date").isNotNull())
    return oldest_per_key(typed.select(*schemas.RAW_SALES.fieldNames()))


def ingest_feed(wh: Warehouse, feed: DataFrame) -> int:
    """Append accepted feed rows whose id the raw table does not hold yet.
    Returns the rows really inserted; a replay inserts nothing."""
    wh.create_if_absent("raw_sales")
    new = ingest_candidates(feed).join(stored_ids(wh, "raw_sales"), "transaction_id", "left_anti")
    return _written_rows(wh, "raw_sales", new)


def ingest_generated(wh: Warehouse, batch: DataFrame, arrived: datetime | None = None) -> int:
    """Append a generated batch (no arrival time of its own) to the raw table
    under the ingest rules, stamped as arrived at `arrived` (default now)."""
    stamped = batch.withColumn("created_at", F.lit(arrived or now_utc()).cast("timestamp"))
    return ingest_feed(wh, stamped)


def raw_days(wh: Warehouse, dates: list) -> DataFrame:
    """Raw rows of the given days, shaped as the feed (sale_date as text).

    Reads only those days' partitions of raw_sales, so a daily run over an
    ingested warehouse touches one day of raw data instead of scanning the
    whole feed.
    """
    rows = wh.table_for_dates("raw_sales", dates)
    return rows.withColumn("sale_date", F.col("sale_date").cast("string")).select(*schemas.FEED.fieldNames())


# Loading cleaned sales ---------------------------------------------------------------


def loadable_rows(cleaned: DataFrame, stored: DataFrame, run_ts: datetime) -> DataFrame:
    """Cleaned rows with no NULL column whose id is not stored on any date."""
    cols = [c for c in schemas.PROCESSED_SALES.fieldNames() if c != "processed_at"]
    complete = cleaned.dropna(subset=cols)
    return (
        complete.join(stored.select("transaction_id"), "transaction_id", "left_anti")
        .select(*cols, F.lit(run_ts).cast("timestamp").alias("processed_at"))
    )


def stored_ids(wh: Warehouse, name: str, lookup: DataFrame | None = None, carried: tuple[str, ...] = ()) -> DataFrame:
    """The ids stored in a table, with the `carried` columns of their rows; with
    `lookup` (the ids of a batch), only those of them that are stored.

    The result then has at most the batch's size. Spark broadcasts the batch's
    ids if their size allows, and the stored ids are scanned but not shuffled.
    """
    ids = wh.table(name).select("transaction_id", *carried)
    if lookup is None:
        return ids
    wanted = lookup.select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct()
    return ids.join(wanted, "transaction_id", "left_semi")


def load_processed(wh: Warehouse, cleaned: DataFrame, run_ts: datetime, lookup: DataFrame | None = None) -> int:
    """Append new cleaned sales to processed_sales; stored rows never change.

    `lookup` may name the ids to look for (for example those of the raw rows
    that the cleaned ones came from); see `stored_ids`.
    """
    wh.create_if_absent("processed_sales")
    rows = loadable_rows(cleaned, stored_ids(wh, "processed_sales", lookup), run_ts)
    return _written_rows(wh, "processed_sales", rows)


# Day summaries -----------------------------------------------------------------------------


def upsert_daily_summary(wh: Warehouse, dates: DataFrame | list, run_ts: datetime) -> list:
    """Recompute the summaries of `dates` from all stored sales of those dates
    and replace their rows; other dates keep their stored rows.

    `dates` is a list of dates or a DataFrame with column summary_date. Only
    the partitions of those dates are read and rewritten. Returns the dates.
    """
    wh.create_if_absent("daily_summary")
    days = dates if isinstance(dates, list) else distinct_dates(dates, "summary_date")
    if not days:
        return days
    wh.create_if_absent("processed_sales")
    rows = summary_for_dates(wh.table_for_dates("processed_sales", days), days).select(
        *schemas.SUMMARY_COLUMNS,
        F.lit(run_ts).cast("timestamp").alias("created_at"),
        F.lit(run_ts).cast("timestamp").alias("updated_at"),
    )
    wh.write("daily_summary", rows.select(*schemas.DAILY_SUMMARY.fieldNames()), mode="overwrite", dynamic=True)
    return days


def stored_summaries(wh: Warehouse, dates: list) -> DataFrame:
    """The stored summary rows of `dates`, in summary column order."""
    return wh.table_for_dates("daily_summary", dates).select(*schemas.SUMMARY_COLUMNS)


# Run log ---------------------------------------------------------------------------------------


def log_run(wh: Warehouse, report: RunReport) -> None:
    """Append one row to the run log; earlier rows are never rewritten."""
    wh.create_if_absent("etl_run_log")
    row = wh.spark.createDataFrame(
        [
            (
                report.run_id,
                report.run_ts,
                report.status,
                report.records_processed,
                report.records_inserted,
                report.error_message,
                report.duration_seconds,
            )
        ],
        schemas.ETL_RUN_LOG,
    )
    wh.write("etl_run_log", row.coalesce(1), mode="append")


# Runs ----------------------------------------------------------------------------------------------


def _run(
    wh: Warehouse,
    extract: Callable[[], DataFrame],
    run_ts: datetime | None,
    after_load: Callable[[], None] | None,
    cache_batch: bool = False,
    run_id: str | None = None,
) -> tuple[RunReport, list | None]:
    """Extract, clean, load, summarise and log one run.

    Returns the report and the list of summarised dates (None when the
    extract was empty). A failure is logged as FAILED and re-raised.
    `cache_batch` keeps a one-day extract in executor memory (spilling to
    disk) while the run reads it several times.
    """
    run_ts = run_ts or now_utc()
    report = RunReport(run_id=run_id or str_uuid(), run_ts=run_ts, status=FAILED)
    started = time.monotonic()
    create_tables(wh)
    batch = None
    try:
        batch = extract()
        if cache_batch:
            batch = batch.persist()
        # Copies of one arrival count once; only the arrival number is shuffled.
        report.records_processed = distinct_arrivals(batch.select("ingest_seq")).count()
        if report.records_processed == 0:
            report.status = COMPLETED
            report.records_inserted = 0
            return report, None
        report.records_inserted = load_processed(wh, clean_sales(batch), run_ts, lookup=batch)
        if after_load is not None:
            after_load()
        dates = distinct_dates(batch.select(parse_sale_date("sale_date").alias("summary_date")), "summary_date")
        upsert_daily_summary(wh, dates, run_ts)
        report.status = SUCCESS
        return report, dates
    except Exception as exc:
        report.status = FAILED
        report.error_message = f"{type(exc).__name__}: {exc}"
        raise
    finally:
        report.duration_seconds = max(time.monotonic() - started, 1e-6)
        log_run(wh, report)
        if cache_batch and batch is not None:
            batch.unpersist()


def run_daily_etl(
    wh: Warehouse,
    feed: DataFrame,
    as_of: date,
    max_rows: int | None = None,
    run_ts: datetime | None = None,
    after_load: Callable[[], None] | None = None,
    run_id: str | None = None,
) -> tuple[RunReport, DataFrame]:
    """The daily run for as_of: its raw rows (newest max_rows if capped) are
    cleaned and loaded, and the as_of summary is rebuilt from all stored sales.

    Returns the run report and the stored summary row of as_of (no row when
    the extract was empty). `after_load` is called between load and summary;
    monitoring hooks and recovery drills use it.
    """
    def extract() -> DataFrame:
        if max_rows is None:
            # Cleaning collapses copies itself; no separate dedup shuffle needed.
            cols = ["ingest_seq", *schemas.BUSINESS_COLUMNS]
            return feed.where(F.col("sale_date").startswith(as_of.isoformat())).select(*cols)
        return extract_daily_batch(feed, as_of, max_rows, ordered=False)

    report, dates = _run(wh, extract, run_ts, after_load, cache_batch=True, run_id=run_id)
    return report, stored_summaries(wh, [] if dates is None else [as_of])


def run_backfill(wh: Warehouse, feed: DataFrame, run_ts: datetime | None = None) -> tuple[RunReport, DataFrame]:
    """Load every raw row with a real sale date in one run (one winner per id
    across all dates) and rebuild the summary of each extracted date."""
    cols = ["ingest_seq", *schemas.BUSINESS_COLUMNS]

    def extract() -> DataFrame:
        return feed.where(parse_sale_date("sale_date").isNotNull()).select(*cols)

    report, dates = _run(wh, extract, run_ts, None)
    return report, stored_summaries(wh, dates or [])


def operate(wh: Warehouse, feed: DataFrame, as_of: date) -> DataFrame:
    """One date's whole round on a warehouse, in place: create missing tables, take
    in the raw feed, load the day from the raw table, renew its summary and log the run,
    also when it fails at any of these steps.

    Returns each table's rows before and after. A second round for the same date
    adds a log row and nothing else."""
    spark = wh.spark

    def counts() -> dict[str, int]:
        return {r.table_name: r.row_count for r in table_row_counts(wh, [t for t in WAREHOUSE_TABLES if wh.exists(t)]).collect()}

    before = counts() if any(wh.exists(t) for t in WAREHOUSE_TABLES) else {}

    def extract() -> DataFrame:
        ingest_feed(wh, feed)
        return raw_days(wh, [as_of])

    _run(wh, extract, None, None, cache_batch=True)
    after = counts()
    return spark.createDataFrame([(t, before.get(t, 0), after[t]) for t in WAREHOUSE_TABLES], "table_name string, rows_before bigint, rows_after bigint")


class StoppedAfterLoad(RuntimeError):
    """Raised by a recovery drill to stop a run between its load and summary."""


def recover_interrupted_run(
    wh: Warehouse, feed: DataFrame, as_of: date, run_ts: datetime | None = None
) -> tuple[list[RunReport], DataFrame]:
    """Recovery drill: a daily run stops after loading and before its summary,
    then the same run is started again. The second run inserts nothing and
    rebuilds the summary from the rows the first run stored."""

    def stop() -> None:
        raise StoppedAfterLoad("run stopped after load, before the summary was written")

    reports = []
    stopped_id = str_uuid()
    try:
        run_daily_etl(wh, feed, as_of, run_ts=run_ts, after_load=stop, run_id=stopped_id)
    except StoppedAfterLoad:
        pass
    first = wh.table("etl_run_log").where(F.col("run_id") == stopped_id).first()
    reports.append(
        RunReport(first.run_id, first.run_date, first.status, first.records_processed, first.records_inserted, first.error_message, first.duration_seconds)
    )
    report, summary = run_daily_etl(wh, feed, as_of, run_ts=None)
    reports.append(report)
    return reports, summary
