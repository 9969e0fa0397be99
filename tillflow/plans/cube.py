"""Stored totals by day, category and region with all subtotals, kept by adding each load.

Every load adds its own totals, with the latest load time among its sales. The next one reads
only the sales loaded after that, which Parquet finds by its statistics, so a load that is
repeated or was stopped halfway counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.sources.warehouse import Warehouse

KEYS = ["sale_date", "category", "region"]


def totals_with_subtotals(sales: DataFrame) -> DataFrame:
    """The totals of loaded sales on all eight levels."""
    made = sales.cube(*KEYS).agg(
        F.grouping_id(*KEYS).cast("int").alias("level"),
        F.sum("total_amount").cast("decimal(28,2)").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.max("total_amount").alias("largest_sale"),
        F.max("processed_at").alias("loaded_until"),
    )
    # Without sales, there would be a grand total of none.
    return made.where("transaction_count > 0").select(*schemas.SALES_CUBE.fieldNames())


def refresh(wh: Warehouse) -> None:
    """Add the sales loaded since the last refresh; the first one takes all."""
    wh.create_if_absent("sales_cube")
    until = wh.table("sales_cube").agg(F.max(F.unix_micros("loaded_until"))).first()[0]
    sales = wh.table("processed_sales")
    if until is not None:
        sales = sales.where(F.col("processed_at") > F.timestamp_micros(F.lit(until)))
    wh.write("sales_cube", totals_with_subtotals(sales))


def renew(wh: Warehouse) -> None:
    """Build a stored cube anew, after stored sales have changed."""
    if wh.exists("sales_cube"):
        wh.replace("sales_cube", totals_with_subtotals(wh.table("processed_sales")))


def read(wh: Warehouse) -> DataFrame:
    """One row per day, category and region, with null for all values of one: eight levels."""
    merged = wh.table("sales_cube").groupBy("level", *KEYS).agg(
        F.sum("total_sales").cast("decimal(28,2)").alias("total_sales"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.sum("transaction_count").cast("bigint").alias("transaction_count"),
        F.max("largest_sale").alias("largest_sale"),
    )
    return merged.drop("level")
