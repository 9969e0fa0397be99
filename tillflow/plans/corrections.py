"""Changes to sales that are already loaded: corrections from the feed, repaired labels, and
customers erased on request.

Corrections and repairs rewrite only the dates they touch and renew those dates' summaries.
Each can be run again after a stop: what is stored already no longer differs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.functions.text import folded
from tillflow.operators.cleaning import LABEL_DEFAULTS, clean_sales
from tillflow.operators.quality import CANONICAL_REGIONS
from tillflow.plans import cube
from tillflow.plans.etl import upsert_daily_summary
from tillflow.sources.warehouse import Warehouse, distinct_dates, fresh_folder

# What a correction can change, in stored order.
CORRECTED = [c for c in schemas.PROCESSED_SALES.fieldNames() if c not in ("transaction_id", "processed_at")]


def _kept(rows: DataFrame, prefix: str) -> DataFrame:
    """Rows written to a new folder of the scratch space, as they are needed after their source has changed."""
    path = fresh_folder(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def find_corrections(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """(transaction_id, old, new): stored sales whose newest cleaned arrival came after they were
    loaded and differs. `old` and `new` hold the nine columns that can change."""
    cleaned = clean_sales(feed, ("created_at",)).dropna()
    arrived = cleaned.select("transaction_id", F.struct(*CORRECTED).alias("new"), "created_at")
    loaded = stored.select("transaction_id", F.struct(*CORRECTED).alias("old"), "processed_at")
    later = loaded.join(arrived, "transaction_id").where(F.col("created_at") > F.col("processed_at"))
    return later.where(~F.col("old").eqNullSafe(F.col("new"))).select("transaction_id", "old", "new")


def apply_corrections(wh: Warehouse, feed: DataFrame, run_ts: datetime) -> DataFrame:
    """Store the corrections of loaded sales that came with the feed, and renew the summaries of
    all dates they touch. A sale may move to another date; none is added or removed.

    Returns each corrected sale's date and total before and after. A second run corrects nothing.
    """
    wh.finish_replacing("processed_sales")
    found = _kept(find_corrections(feed, wh.table("processed_sales")), "corrections")
    dates = found.select(F.explode(F.array("old.sale_date", "new.sale_date")).alias("day"))
    if days := distinct_dates(dates, "day"):
        rows = wh.table_for_dates("processed_sales", days).join(found.select("transaction_id", "new"), "transaction_id", "left")
        is_new = F.col("new").isNotNull()
        values = {c: F.when(is_new, F.col("new")[c]).otherwise(F.col(c)) for c in CORRECTED}
        values["processed_at"] = F.when(is_new, F.lit(run_ts).cast("timestamp")).otherwise(F.col("processed_at"))
        wh.replace_days("processed_sales", rows.withColumns(values).select(*schemas.PROCESSED_SALES.fieldNames()), days)
        upsert_daily_summary(wh, days, run_ts)
        cube.renew(wh)
    return found.select(
        "transaction_id",
        F.col("old.sale_date").alias("old_sale_date"),
        F.col("new.sale_date").alias("new_sale_date"),
        F.col("old.total_amount").alias("old_total_amount"),
        F.col("new.total_amount").alias("new_total_amount"),
    )


def _respelled(stored: DataFrame, column: str, canonical: DataFrame) -> DataFrame:
    """(column, repaired) for each stored label that isn't canonical but is like exactly one that
    is, apart from case, surrounding white space and Unicode form."""
    labels = canonical.select(F.col(column).alias("_label")).distinct()
    only = labels.groupBy(folded("_label").alias("_like")).agg(F.count(F.lit(1)).alias("_n"), F.min("_label").alias("repaired")).where("_n = 1")
    others = stored.select(column).distinct().join(labels, F.col(column) == F.col("_label"), "left_anti")
    return others.withColumn("_like", folded(column)).join(only.drop("_n"), "_like").select(column, "repaired")


def repaired_labels(stored: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The stored sales with product, category and region as the catalogue spells them, and
    `changed`, true where any of the three differs from before.

    The category for sales that came without one becomes that of the repaired product, if the
    catalogue has just one for it."""
    regions = stored.sparkSession.createDataFrame([(r,) for r in CANONICAL_REGIONS], "region string")
    rows = stored.withColumn("_before", F.struct("product_name", "category", "region"))
    for column, canonical in (("product_name", catalogue), ("category", catalogue), ("region", regions)):
        rows = rows.join(_respelled(stored, column, canonical), column, "left").withColumn(column, F.coalesce("repaired", column)).drop("repaired")
    single = catalogue.groupBy("product_name").agg(F.min("category").alias("_own"), F.max("category").alias("_last")).where("_own = _last").drop("_last")
    category = F.when(F.col("category") == LABEL_DEFAULTS["category"], F.coalesce("_own", "category")).otherwise(F.col("category"))
    rows = rows.join(single, "product_name", "left").withColumn("category", category)
    changed = ~F.struct("product_name", "category", "region").eqNullSafe(F.col("_before"))
    return rows.select(*stored.columns, changed.alias("changed"))


def repair_labels(wh: Warehouse, run_ts: datetime) -> DataFrame:
    """Store the repaired labels of loaded sales and renew the summaries of the dates that changed.

    Returns every sale's labels and whether they changed. A second run changes nothing."""
    wh.finish_replacing("processed_sales")
    labels = ["transaction_id", "product_name", "category", "region", "changed"]
    columns = schemas.PROCESSED_SALES.fieldNames()
    found = _kept(repaired_labels(wh.table("processed_sales"), wh.table("catalogue")), "labels")
    if days := distinct_dates(found.where("changed"), "sale_date"):
        wh.replace_days("processed_sales", found.where(F.col("sale_date").isin(days)).select(*columns), days)
        upsert_daily_summary(wh, days, run_ts)
        cube.renew(wh)
    return found.select(*labels)


def _is_one_of(customer_ids: Sequence[str]) -> Column:
    wanted = [c.strip().lower() for c in customer_ids]
    return F.coalesce(F.lower(F.regexp_replace("customer_id", r"(?U)^\s+|\s+$", "")).isin(wanted), F.lit(False))


def erase_customers(wh: Warehouse, customer_ids: Sequence[str], names: Sequence[str] = ("sales_feed", "processed_sales")) -> DataFrame:
    """Put the placeholder for an unknown customer in place of the given ids, in whatever case and
    white space they are written. No other value changes.

    Each table is written anew and switched when it is complete, so that a stopped run leaves
    whole tables and can be repeated. Returns (table_name, rows_erased, rows_total). Files that
    this run didn't write are never deleted: `wh.drop_replaced(name)` names those that still
    hold the old rows, for their owner to delete.
    """
    placeholder = LABEL_DEFAULTS["customer_id"]
    counts = []
    for name in names:
        rows = wh.table(name)
        found = _is_one_of(customer_ids) & (F.col("customer_id") != placeholder)
        erased = rows.select(F.count_if(found).cast("bigint").alias("rows_erased"), F.count(F.lit(1)).alias("rows_total")).first()
        if erased.rows_erased:
            wh.replace(name, rows.withColumn("customer_id", F.when(found, placeholder).otherwise(F.col("customer_id"))))
            wh.drop_replaced(name)
        counts.append((name, erased.rows_erased, erased.rows_total))
    return wh.spark.createDataFrame(counts, "table_name string, rows_erased bigint, rows_total bigint")
