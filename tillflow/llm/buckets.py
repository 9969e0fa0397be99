"""Candidate buckets of any size, compared in cells of bounded size.

Similarity joins put rows into buckets and compare the rows of a bucket. A
bucket may hold a large share of all rows (near copies of one page, say), so a
bucket over `limit` rows is dealt into parts, and each pair of parts becomes a
cell of its own. Every pair of rows still meets in exactly one cell, and no task
holds more than two parts at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(rows: DataFrame, key: str, table: DataFrame, table_key: str, how: str = "inner") -> DataFrame:
    """Join rows to a table that is unique by its key.

    Many rows may share one key. Adaptive execution splits such a key's
    partition only when both inputs of the join have an exchange of their own,
    which an aggregated table doesn't get when it is joined on its grouping
    column. So both sides are joined on the bits of the key, inverted.
    """
    left = rows.withColumn("_key", F.bitwise_not(key))
    right = table.withColumn("_key", F.bitwise_not(table_key)).drop(table_key)
    return left.join(right, "_key", how).drop("_key")


def split_large(rows: DataFrame, bucket: str, member: str, limit: int) -> DataFrame:
    """Rows by cell: replaces `bucket` by `cell` (bigint) and `side` (0 or 1).

    Buckets of one row are left out, having nothing to compare. In a cell whose
    rows are all of side 0, each pair is to be compared; in one with both sides,
    each row of side 0 with each row of side 1.
    """
    sizes = rows.groupBy(F.col(bucket).alias("_bucket")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    parts = F.ceil(F.col("_rows") / F.lit(limit)).cast("int")
    dealt = (
        lookup(rows, bucket, sizes, "_bucket")
        .withColumn("_parts", parts)
        .withColumn("_part", F.pmod(F.xxhash64(member), F.col("_parts")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    )
    low, high = F.least("_part", "_other"), F.greatest("_part", "_other")
    cells = dealt.withColumn("cell", F.xxhash64(bucket, low, high)).withColumn("side", (F.col("_part") > F.col("_other")).cast("int"))
    return cells.drop(bucket, "_rows", "_parts", "_part", "_other")


def by_cell(rows: DataFrame, member: str) -> DataFrame:
    """Brings the rows of each cell together, sorted by cell, then member."""
    return rows.repartition("cell").sortWithinPartitions("cell", member)
