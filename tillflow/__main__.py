"""Run one query over a warehouse folder from the command line.

    python -m tillflow summary_by_date /data/warehouse
    python -m tillflow top_products /data/warehouse --output /data/reports/top.parquet
    python -m tillflow --list

Without --output the first rows are printed; with it the whole result is
written as Parquet. Queries only read the folder: what jobs write goes beside it, into
the folder named by spark.checkpoint.dir.

With --in-place a command works on your own warehouse and changes it:

    python -m tillflow --in-place setup /data/warehouse
    python -m tillflow --in-place generate /data/warehouse --date 2025-06-30 --count 100
    python -m tillflow --in-place load /data/warehouse --date 2025-06-30
    python -m tillflow --in-place run /data/warehouse --date 2025-06-30

`setup` creates missing tables, `generate` adds synthetic raw sales, `load` loads one day
of the raw table and renews its summary, and `run` does all of it from `sales_feed`.
"""

from __future__ import annotations

import argparse
import sys
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.generator import generate_sales
from tillflow.plans import etl, jobs, setup, warehouse_jobs
from tillflow.settings import DEFAULT_AS_OF
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming import jobs as streaming_jobs

_MODULES = (jobs, warehouse_jobs, streaming_jobs)


def find_query(name: str):
    """The function of (spark, folder) that runs the named query."""
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(name)


def query_names() -> list[str]:
    names = set()
    for module in _MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                names.add(name)
    return sorted(names)


def change_warehouse(spark: SparkSession, command: str, folder: str, as_of: date, count: int) -> DataFrame:
    """Run a command on the warehouse itself and return what it reports."""
    wh = Warehouse(spark, folder)
    if command == "setup":
        return setup.setup_warehouse(wh)
    if command == "run":
        return etl.operate(wh, wh.table("sales_feed"), as_of)
    if command == "generate":
        etl.create_tables(wh)
        top = wh.table("raw_sales").agg(F.max("ingest_seq")).first()[0] or 0
        etl.ingest_generated(wh, generate_sales(wh.table("catalogue"), count, as_of, top, top + 1))
        return setup.table_row_counts(wh, ["raw_sales"])
    if command == "load":
        etl.create_tables(wh)
        return etl.run_daily_etl(wh, etl.raw_days(wh, [as_of]), as_of)[1]
    raise KeyError(command)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillflow", description="Run a sales warehouse query.")
    parser.add_argument("query", nargs="?", help="query name; --list shows them")
    parser.add_argument("folder", nargs="?", help="warehouse folder holding <table>.parquet")
    parser.add_argument("--output", help="write the whole result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--in-place", action="store_true", help="run setup, generate, load or run on the warehouse itself")
    parser.add_argument("--date", type=date.fromisoformat, default=DEFAULT_AS_OF, help="the day to work on, with --in-place")
    parser.add_argument("--count", type=int, default=100, help="sales to generate")
    parser.add_argument("--list", action="store_true", help="list the queries")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(query_names()))
        return 0
    if not args.folder:
        parser.error("folder is required")
    spark = (
        SparkSession.builder.appName(f"tillflow-{args.query}")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.in_place:
        df = change_warehouse(spark, args.query, args.folder, args.date, args.count)
    else:
        df = find_query(args.query)(spark, args.folder)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
