"""The dashboard's data sets over a trailing report window.

The window keeps sales dated on or after as_of minus `days`, with no upper
bound, so later dates count too. On a table laid out by sale_date the window
filter becomes a partition filter and only the window's folders are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillflow.functions.formatting import currency_text, integer_text, label_text
from tillflow.functions.parsing import round_cents

DEFAULT_DAYS = 30
DEFAULT_LIMIT = 10


def _check_non_negative(**params: int) -> None:
    for name, value in params.items():
        if value is None or int(value) < 0:
            raise ValueError(f"{name} must be a non-negative integer, got {value!r}")


def trailing_window(processed: DataFrame, as_of: date, days: int = DEFAULT_DAYS) -> DataFrame:
    """Sales dated on or after as_of - days."""
    _check_non_negative(days=days)
    return processed.where(F.col("sale_date") >= F.date_sub(F.lit(as_of), int(days)))


def _money_sum(c: str = "total_amount"):
    return F.sum(c).cast("decimal(28,2)").alias("total_sales")


def sales_by_category(processed: DataFrame, as_of: date, days: int = DEFAULT_DAYS) -> DataFrame:
    return (
        trailing_window(processed, as_of, days)
        .groupBy("category", "sale_date")
        .agg(_money_sum(), F.count(F.lit(1)).alias("transaction_count"), F.sum("quantity").cast("bigint").alias("total_quantity"))
        .orderBy(F.desc("sale_date"), F.desc("total_sales"), "category")
    )


def sales_by_region(processed: DataFrame, as_of: date, days: int = DEFAULT_DAYS) -> DataFrame:
    return (
        trailing_window(processed, as_of, days)
        .groupBy("region", "sale_date")
        .agg(_money_sum(), F.count(F.lit(1)).alias("transaction_count"))
        .orderBy(F.desc("sale_date"), F.desc("total_sales"), "region")
    )


def sales_time_series(processed: DataFrame, as_of: date, days: int = DEFAULT_DAYS) -> DataFrame:
    """Daily revenue, count and units; days without sales are absent."""
    return (
        trailing_window(processed, as_of, days)
        .groupBy(F.col("sale_date").alias("date"))
        .agg(_money_sum(), F.count(F.lit(1)).alias("transaction_count"), F.sum("quantity").cast("bigint").alias("total_quantity"))
        .orderBy("date")
    )


def top_products(processed: DataFrame, as_of: date, days: int = DEFAULT_DAYS, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The `limit` best-selling (product_name, category) pairs by revenue.

    Ties rank by product_name, then category. The ranking runs over one row per
    product, and Spark plans the ordered limit as a per-task top-k followed by a
    final merge, so no task sorts more than `limit` rows per partition.
    """
    per_product = (
        trailing_window(processed, as_of, days)
        .groupBy("product_name", "category")
        .agg(_money_sum(), F.sum("quantity").cast("bigint").alias("total_quantity"), F.count(F.lit(1)).alias("transaction_count"))
    )
    return best_products(per_product, limit)


def best_products(per_product: DataFrame, limit: int) -> DataFrame:
    """Rank totals per product and category, and keep the first `limit`."""
    _check_non_negative(limit=limit)
    order = [F.desc("total_sales"), "product_name", "category"]
    top = per_product.orderBy(*order).limit(int(limit))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_name", "category", "total_sales", "total_quantity", "transaction_count",
        round_cents(F.col("total_sales") / F.col("transaction_count")).alias("avg_price"),
    ).orderBy("rank")


def category_totals(processed: DataFrame, as_of: date, days: int = DEFAULT_DAYS) -> DataFrame:
    return (
        trailing_window(processed, as_of, days)
        .groupBy("category")
        .agg(_money_sum())
        .orderBy(F.desc("total_sales"), "category")
    )


def region_totals(processed: DataFrame, as_of: date, days: int = DEFAULT_DAYS) -> DataFrame:
    return (
        trailing_window(processed, as_of, days)
        .groupBy("region")
        .agg(_money_sum())
        .orderBy(F.desc("total_sales"), "region")
    )


def category_share(processed: DataFrame, as_of: date, days: int = DEFAULT_DAYS) -> DataFrame:
    """Each category's revenue and its share of the window's revenue."""
    return shares(trailing_window(processed, as_of, days).groupBy("category").agg(_money_sum()))


def shares(per_cat: DataFrame) -> DataFrame:
    """Add to revenue per category its share of the whole.

    The grand total is a one-row aggregate of the per-category rows; the join
    with it is a broadcast of that single row.
    """
    grand = per_cat.agg(F.sum("total_sales").alias("_grand"))
    return (
        per_cat.crossJoin(F.broadcast(grand))
        .select(
            "category",
            "total_sales",
            F.when(F.col("_grand") != 0, F.col("total_sales").cast("double") / F.col("_grand").cast("double")).alias("share"),
        )
        .orderBy(F.desc("total_sales"), "category")
    )


def window_totals(processed: DataFrame, as_of: date, days: int = DEFAULT_DAYS) -> DataFrame:
    """The window's totals for all dashboard reports, from one read of the sales.

    `view` names what a row totals: 'category' and 'region' rows are per sale_date, 'product'
    rows per product_name and category. Columns that a view doesn't group by are null.
    """
    columns = ["category", "region", "product_name", "sale_date"]
    sets = [["category", "sale_date"], ["region", "sale_date"], ["product_name", "category"]]
    view = F.when(F.grouping("product_name") == 0, "product").when(F.grouping("region") == 0, "region").otherwise("category")
    return (
        trailing_window(processed, as_of, days)
        .groupingSets([[F.col(c) for c in group] for group in sets], *columns)
        .agg(
            view.alias("view"),
            _money_sum(),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.count(F.lit(1)).alias("transaction_count"),
        )
    )


def region_category_totals(processed: DataFrame, as_of: date, days: int = DEFAULT_DAYS) -> DataFrame:
    """Revenue of each (region, category) pair with its share of the region."""
    pairs = (
        trailing_window(processed, as_of, days)
        .groupBy("region", "category")
        .agg(_money_sum(), F.count(F.lit(1)).alias("transaction_count"))
    )
    per_region = pairs.groupBy("region").agg(F.sum("total_sales").alias("_region_sales"))
    return pairs.join(per_region, "region").select(
        "region",
        "category",
        "total_sales",
        "transaction_count",
        F.when(F.col("_region_sales") != 0, F.col("total_sales").cast("double") / F.col("_region_sales").cast("double")).alias(
            "share_of_region"
        ),
    )


def top_products_report(processed: DataFrame, as_of: date, days: int = DEFAULT_DAYS, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The top products as display text, ranked on the numbers first."""
    return top_products(processed, as_of, days, limit).select(
        "rank",
        "product_name",
        "category",
        currency_text("total_sales").alias("total_sales_text"),
        integer_text("total_quantity").alias("qty_sold_text"),
        integer_text("transaction_count").alias("transactions_text"),
        currency_text("avg_price").alias("avg_price_text"),
    ).orderBy("rank")


def summary_for_date(summary: DataFrame, day: date) -> DataFrame:
    """The stored summary row of one date, or no row."""
    return summary.where(F.col("summary_date") == F.lit(day))


def kpi_report(summary: DataFrame, day: date) -> DataFrame:
    """The headline figures of one day as display text, from the stored summary."""
    return summary_for_date(summary, day).select(
        "summary_date",
        currency_text("total_sales").alias("total_sales_text"),
        integer_text("transaction_count").alias("transactions_text"),
        currency_text("average_transaction_value").alias("average_text"),
        integer_text("total_quantity").alias("quantity_text"),
        label_text("top_category").alias("top_category"),
        label_text("top_region").alias("top_region"),
    )


def distinct_categories(catalogue: DataFrame) -> DataFrame:
    return catalogue.select("category").distinct()


def basket_value_bands(processed: DataFrame, edges: Sequence[float] = (25, 50, 100, 250, 500)) -> DataFrame:
    """Sales per month, category and band of sale total, for pricing reviews.

    Ascending `edges` cut totals into bands numbered from 1; a total equal to an edge
    belongs to the band that starts there. `share` is the band's part of the sales of
    its month and category.
    """
    if not edges or list(edges) != sorted(set(edges)):
        raise ValueError(f"edges must ascend, got {edges!r}")
    cuts = F.array(*[F.lit(str(e)).cast("decimal(18,2)") for e in edges])
    band = F.size(F.filter(cuts, lambda edge: edge <= F.col("total_amount"))) + 1
    counted = processed.groupBy(F.trunc("sale_date", "month").alias("month"), "category", band.cast("int").alias("band")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"), F.sum("total_amount").cast("decimal(28,2)").alias("total_sales")
    )
    whole = F.sum("transaction_count").over(Window.partitionBy("month", "category"))
    return counted.select(
        "month",
        "category",
        "band",
        F.try_element_at(cuts, F.nullif(F.col("band") - 1, F.lit(0))).alias("band_from"),
        F.try_element_at(cuts, F.col("band")).alias("band_to"),
        "transaction_count",
        "total_sales",
        (F.col("transaction_count") / whole).alias("share"),
    )
