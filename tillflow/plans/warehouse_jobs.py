"""Jobs that write tables, tried on the tables of a folder.

Each job takes a Spark session and the folder of a warehouse, whose tables it only
reads. What it writes goes beside them, into a new folder below the shared scratch
folder (spark.checkpoint.dir), and is returned read back from storage.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.operators import active, cleaning, reports
from tillflow.operators.generator import generate_sales as generate_rows
from tillflow.plans import corrections, cube, dashboard, etl, setup
from tillflow.settings import DEFAULT_AS_OF
from tillflow.sources import csv_export
from tillflow.sources.warehouse import Warehouse, fresh_folder, fresh_warehouse, layered_warehouse

def setup_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Create the missing tables next to the stored ones and report row counts."""
    return setup.setup_warehouse(layered_warehouse(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return setup.table_row_counts(Warehouse(spark, folder), ["sales_feed", "processed_sales", "daily_summary", "etl_run_log", "catalogue"])


def date_partitioned_layout(spark: SparkSession, folder: str) -> DataFrame:
    source = Warehouse(spark, folder)
    return setup.date_partitioned_layout(source.table("processed_sales"), fresh_warehouse(spark))


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export processed_sales as CSV and return the export read back."""
    path = fresh_folder(spark, "export") + "/processed_sales"
    csv_export.write_csv(Warehouse(spark, folder).table("processed_sales"), path)
    return csv_export.read_csv(spark, path, schemas.PROCESSED_SALES)


def export_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the raw feed as CSV, dirty values as they are, and return the export read back."""
    path = fresh_folder(spark, "export") + "/sales_feed"
    csv_export.write_csv(Warehouse(spark, folder).table("sales_feed"), path)
    return csv_export.read_csv(spark, path, schemas.FEED)


def ingest_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the whole feed into an empty raw table and return that."""
    wh = fresh_warehouse(spark)
    etl.ingest_feed(wh, Warehouse(spark, folder).table("sales_feed"))
    return wh.table("raw_sales")


def load_processed(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """Load the cleaned feed into processed_sales; return the appended rows."""
    wh = layered_warehouse(spark, folder)
    run_ts = run_ts or etl.now_utc()
    etl.load_processed(wh, cleaning.clean_sales(wh.table("sales_feed")), run_ts)
    return wh.table("processed_sales").where(F.col("processed_at") == F.lit(run_ts).cast("timestamp"))


def upsert_daily_summary(
    spark: SparkSession, folder: str, dates: list[date] | None = None, run_ts: datetime | None = None
) -> DataFrame:
    """Recompute the chosen dates (default June 2025) and return the whole summary table."""
    wh = layered_warehouse(spark, folder)
    if dates is None:
        wanted = spark.range(1).select(
            F.explode(F.sequence(F.lit(date(2025, 6, 1)), F.lit(date(2025, 6, 30)))).alias("summary_date")
        )
    else:
        wanted = spark.createDataFrame([(d,) for d in dates], "summary_date date")
    etl.upsert_daily_summary(wh, wanted, run_ts or etl.now_utc())
    return wh.table("daily_summary")


def daily_etl(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF, max_rows: int | None = None) -> DataFrame:
    wh = layered_warehouse(spark, folder)
    _, summary = etl.run_daily_etl(wh, wh.table("sales_feed"), as_of, max_rows)
    return summary


def log_etl_run(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF, run_ts: datetime | None = None) -> DataFrame:
    """Run the daily job, dated run_ts, and return the run log afterwards."""
    wh = layered_warehouse(spark, folder)
    etl.run_daily_etl(wh, wh.table("sales_feed"), as_of, run_ts=run_ts)
    return wh.table("etl_run_log")


def run_own_warehouse(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Set up, ingest, load and summarise one date; each table's rows before and after."""
    wh = layered_warehouse(spark, folder)
    return etl.operate(wh, wh.table("sales_feed"), as_of)


def backfill_etl(spark: SparkSession, folder: str) -> DataFrame:
    wh = layered_warehouse(spark, folder)
    _, summary = etl.run_backfill(wh, wh.table("sales_feed"))
    return summary


def etl_restart_after_failure(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    wh = layered_warehouse(spark, folder)
    _, summary = etl.recover_interrupted_run(wh, wh.table("sales_feed"), as_of)
    return summary


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected arrivals to a quarantine table and return it."""
    source = Warehouse(spark, folder)
    wh = fresh_warehouse(spark)
    rejects = cleaning.quarantine_rejects(source.table("sales_feed"), source.table("processed_sales"))
    rejects.write.mode("errorifexists").parquet(wh.path("quarantine"))
    return spark.read.parquet(wh.path("quarantine"))


def generate_sales(
    spark: SparkSession,
    folder: str,
    count: int = 100,
    as_of: date = DEFAULT_AS_OF,
    seed: int = 0,
    first_seq: int | None = None,
    ingest_into: Warehouse | None = None,
) -> DataFrame:
    """A synthetic batch from the catalogue. Numbering continues after the
    feed's highest ingest_seq unless first_seq is given. With `ingest_into`,
    the batch is also appended to that warehouse's raw table under the ingest
    rules."""
    source = Warehouse(spark, folder)
    if first_seq is None:
        top = source.table("sales_feed").agg(F.max("ingest_seq")).collect()[0][0]
        first_seq = (top or 0) + 1
    batch = generate_rows(source.table("catalogue"), count, as_of, seed, first_seq)
    if ingest_into is not None:
        etl.ingest_generated(ingest_into, batch)
    return batch


def dashboard_refresh(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF, days: int = reports.DEFAULT_DAYS, limit: int = reports.DEFAULT_LIMIT
) -> DataFrame:
    source = Warehouse(spark, folder)
    return dashboard.dashboard_refresh(source, fresh_warehouse(spark, "reports"), as_of, days, limit)


def apply_corrections(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """Take the feed's later corrections into the loaded sales; each corrected sale before and after."""
    wh = layered_warehouse(spark, folder)
    return corrections.apply_corrections(wh, wh.table("sales_feed"), run_ts or etl.now_utc())


def repair_labels(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """Bring the labels of loaded sales into the catalogue's spelling; every sale's labels afterwards."""
    return corrections.repair_labels(layered_warehouse(spark, folder), run_ts or etl.now_utc())


def erase_customers(spark: SparkSession, folder: str, customer_ids: tuple[str, ...] = ("CUST-50500",)) -> DataFrame:
    """Erase customers from the raw feed and the loaded sales; how many rows of each changed."""
    return corrections.erase_customers(layered_warehouse(spark, folder), customer_ids)


def refresh_sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stored cube, load the cleaned feed, add only the new sales and return the cube."""
    wh = layered_warehouse(spark, folder)
    cube.refresh(wh)
    etl.load_processed(wh, cleaning.clean_sales(wh.table("sales_feed")), etl.now_utc())
    cube.refresh(wh)
    return cube.read(wh)


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Store each day's customers as a sketch, then count those of the last 7, 30 and 90 days from the sketches."""
    wh = fresh_warehouse(spark)
    wh.write("daily_customers", active.daily_customers(Warehouse(spark, folder).table("processed_sales")))
    return active.active_customers(wh.table("daily_customers"))
