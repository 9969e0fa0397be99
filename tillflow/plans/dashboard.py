"""One job that refreshes every dashboard data set and stores each as a table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators import reports
from tillflow.sources.warehouse import Warehouse

REPORT_NAMES = ["kpi_report", "sales_by_category", "sales_by_region", "top_products", "sales_time_series", "category_share"]


def report_sets(summary: DataFrame, totals: DataFrame, as_of: date, limit: int) -> dict[str, DataFrame]:
    """The six data sets for one day and window, each as its own query defines, from the
    stored summaries and the `window_totals` of the sales."""
    by_category, by_region, by_product = (totals.where(F.col("view") == v) for v in ("category", "region", "product"))
    money = F.sum("total_sales").cast("decimal(28,2)").alias("total_sales")
    units = [F.sum(c).cast("bigint").alias(c) for c in ("transaction_count", "total_quantity")]
    newest = [F.desc("sale_date"), F.desc("total_sales")]
    return {
        "kpi_report": reports.kpi_report(summary, as_of),
        "sales_by_category": by_category.select(
            "category", "sale_date", "total_sales", "transaction_count", "total_quantity"
        ).orderBy(*newest, "category"),
        "sales_by_region": by_region.select("region", "sale_date", "total_sales", "transaction_count").orderBy(*newest, "region"),
        "top_products": reports.best_products(by_product, limit),
        "sales_time_series": by_category.groupBy(F.col("sale_date").alias("date")).agg(money, *units).orderBy("date"),
        "category_share": reports.shares(by_category.groupBy("category").agg(money)),
    }


def dashboard_refresh(
    wh: Warehouse, target: Warehouse, as_of: date, days: int = reports.DEFAULT_DAYS, limit: int = reports.DEFAULT_LIMIT
) -> DataFrame:
    """Write each data set as table `report_<name>` in `target`, replacing the
    previous version, and return the rows written per data set.

    The sales are read once: their totals are kept while the reports are written.
    An empty data set is still written, so readers find its schema. Errors
    propagate, and a report that fails keeps its previous version.
    """
    counts = []
    totals = reports.window_totals(wh.table("processed_sales"), as_of, days).persist()
    try:
        for name, df in report_sets(wh.table("daily_summary"), totals, as_of, limit).items():
            target.replace(f"report_{name}", df)
            target.drop_replaced(f"report_{name}")
            n = wh.spark.read.parquet(target.path(f"report_{name}")).count()
            counts.append((name, n))
    finally:
        totals.unpersist()
    return wh.spark.createDataFrame(counts, "report_name string, row_count bigint")
