"""Read-only jobs: each takes a Spark session and the folder of a warehouse,
reads the tables it needs with their fixed schemas and returns a lazy DataFrame.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import approx, baskets, cleaning, customers, history, quality, reports, runs, segments, summary, timeseries
from tillflow.settings import DEFAULT_AS_OF
from tillflow.sources.warehouse import Warehouse


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(spark, folder)


# Cleaning of the raw feed ---------------------------------------------------


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_sales(_wh(spark, folder).table("sales_feed"))


def coerce_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.quantity_view(_wh(spark, folder).table("sales_feed"))


def coerce_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.unit_price_view(_wh(spark, folder).table("sales_feed"))


def parse_sale_date(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.sale_date_view(_wh(spark, folder).table("sales_feed"))


def derive_total_amount(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.total_amount_view(_wh(spark, folder).table("sales_feed"))


def dedup_newest(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedup_newest(_wh(spark, folder).table("sales_feed"))


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.defaults_view(_wh(spark, folder).table("sales_feed"))


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.validity_view(_wh(spark, folder).table("sales_feed"))


def cleaning_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cleaning_counts(_wh(spark, folder).table("sales_feed"))


# Day summaries ---------------------------------------------------------------


def summary_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return summary.summary_by_date(_wh(spark, folder).table("processed_sales"))


def daily_totals(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return summary.daily_totals(_wh(spark, folder).table("processed_sales"), as_of)


def top_category_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return summary.top_category_by_day(_wh(spark, folder).table("processed_sales"))


def top_region_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return summary.top_region_by_day(_wh(spark, folder).table("processed_sales"))


def day_category_region_totals(spark: SparkSession, folder: str) -> DataFrame:
    return summary.day_category_region_totals(_wh(spark, folder).table("processed_sales"))


def summary_drift(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return summary.summary_drift(wh.table("daily_summary"), wh.table("processed_sales"))


# Dashboard data sets ------------------------------------------------------------


def sales_by_category(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF, days: int = reports.DEFAULT_DAYS) -> DataFrame:
    return reports.sales_by_category(_wh(spark, folder).table("processed_sales"), as_of, days)


def sales_by_region(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF, days: int = reports.DEFAULT_DAYS) -> DataFrame:
    return reports.sales_by_region(_wh(spark, folder).table("processed_sales"), as_of, days)


def sales_time_series(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF, days: int = reports.DEFAULT_DAYS) -> DataFrame:
    return reports.sales_time_series(_wh(spark, folder).table("processed_sales"), as_of, days)


def top_products(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF, days: int = reports.DEFAULT_DAYS, limit: int = reports.DEFAULT_LIMIT
) -> DataFrame:
    return reports.top_products(_wh(spark, folder).table("processed_sales"), as_of, days, limit)


def top_products_report(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF, days: int = reports.DEFAULT_DAYS, limit: int = reports.DEFAULT_LIMIT
) -> DataFrame:
    return reports.top_products_report(_wh(spark, folder).table("processed_sales"), as_of, days, limit)


def category_totals(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF, days: int = reports.DEFAULT_DAYS) -> DataFrame:
    return reports.category_totals(_wh(spark, folder).table("processed_sales"), as_of, days)


def category_share(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF, days: int = reports.DEFAULT_DAYS) -> DataFrame:
    return reports.category_share(_wh(spark, folder).table("processed_sales"), as_of, days)


def region_totals(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF, days: int = reports.DEFAULT_DAYS) -> DataFrame:
    return reports.region_totals(_wh(spark, folder).table("processed_sales"), as_of, days)


def region_category_totals(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF, days: int = reports.DEFAULT_DAYS) -> DataFrame:
    return reports.region_category_totals(_wh(spark, folder).table("processed_sales"), as_of, days)


def basket_value_bands(spark: SparkSession, folder: str) -> DataFrame:
    return reports.basket_value_bands(_wh(spark, folder).table("processed_sales"))


def summary_for_date(spark: SparkSession, folder: str, day: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.summary_for_date(_wh(spark, folder).table("daily_summary"), day)


def kpi_report(spark: SparkSession, folder: str, day: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.kpi_report(_wh(spark, folder).table("daily_summary"), day)


def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_categories(_wh(spark, folder).table("catalogue"))


# Feed health ----------------------------------------------------------------------


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.feed_column_profile(_wh(spark, folder).table("sales_feed"))


def unknown_product_names(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.unknown_product_names(wh.table("sales_feed"), wh.table("catalogue"))


def category_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.category_mismatch(wh.table("sales_feed"), wh.table("catalogue"))


def price_out_of_band(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.price_out_of_band(wh.table("sales_feed"), wh.table("catalogue"))


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.label_variants(wh.table("sales_feed"), wh.table("catalogue"))


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_transactions(_wh(spark, folder).table("sales_feed"))


def late_arrivals(spark: SparkSession, folder: str, lag_days: int = 1) -> DataFrame:
    return quality.late_arrivals(_wh(spark, folder).table("sales_feed"), lag_days)


def unseen_transactions(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.unseen_transactions(wh.table("sales_feed"), wh.table("processed_sales"))


def ids_already_loaded(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.ids_already_loaded(wh.table("sales_feed"), wh.table("processed_sales"))


def extract_daily_batch(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF, max_rows: int | None = None) -> DataFrame:
    return quality.extract_daily_batch(_wh(spark, folder).table("sales_feed"), as_of, max_rows)


# Run log ----------------------------------------------------------------------------


def failed_runs(spark: SparkSession, folder: str) -> DataFrame:
    return runs.failed_runs(_wh(spark, folder).table("etl_run_log"))


def run_history_stats(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_history_stats(_wh(spark, folder).table("etl_run_log"))


# Customers and time ------------------------------------------------------------------


def customer_spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_spend_summary(_wh(spark, folder).table("processed_sales"))


def heavy_customers(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    return customers.heavy_customers(_wh(spark, folder).table("processed_sales"), min_share)


def sales_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    return customers.sales_by_weekday_hour(_wh(spark, folder).table("processed_sales"))


def rolling_7day_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.rolling_7day_revenue(_wh(spark, folder).table("processed_sales"))


def revenue_anomaly_days(spark: SparkSession, folder: str, lookback: int = 28, threshold: float = 3.0) -> DataFrame:
    return timeseries.revenue_anomaly_days(_wh(spark, folder).table("processed_sales"), lookback, threshold)


def revenue_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.revenue_trend_fit(_wh(spark, folder).table("processed_sales"))


def daily_revenue_forecast(spark: SparkSession, folder: str, horizon: int = 28, history_days: int | None = None) -> DataFrame:
    """Forecast from the whole loaded history, or from its last `history_days`."""
    return timeseries.daily_revenue_forecast(_wh(spark, folder).table("processed_sales"), horizon, history_days)


def customer_segments(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    return segments.customer_segments(_wh(spark, folder).table("processed_sales"), k=k)


def approx_daily_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_customers(_wh(spark, folder).table("processed_sales"))


def approx_sale_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_sale_total_quantiles(_wh(spark, folder).table("processed_sales"))


def sampled_category_revenue(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return approx.sampled_category_revenue(_wh(spark, folder).table("processed_sales"), fraction, seed)


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.monthly_category_revenue(_wh(spark, folder).table("processed_sales"))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_cohort_retention(_wh(spark, folder).table("processed_sales"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.products_bought_together(_wh(spark, folder).table("processed_sales"))


def revenue_as_known(spark: SparkSession, folder: str) -> DataFrame:
    return history.revenue_as_known(_wh(spark, folder).table("sales_feed"))
