"""Shards of equal size in the order of a Hilbert curve over several columns.

Rows that are alike in all of the columns lie near each other on the curve, so each shard
covers a small range of every one of them, and a filter on any column skips most shards by
their files' statistics.

Each column is cut into steps that hold about as many rows each. A row's steps name a cell
of a grid, whose size doesn't depend on the table's. Curve and places are worked out for the
cells; the rows themselves are shuffled once, to number those of a cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_curve(cells: DataFrame, steps: Sequence[str], bits: int) -> DataFrame:
    """Adds `_curve`: each cell's place on the Hilbert curve through a grid with 2**bits steps
    in each of the given columns, by Skilling's bit operations (Programming the Hilbert curve, 2004)."""

    def each(bits_: range) -> Column:
        return F.array(*[F.lit(b) for b in bits_]).cast("array<int>")

    def has(number: Column, bit: Column) -> Column:
        return F.getbit(number, bit) == 1

    def below(bit: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1), bit) - 1

    def turned(x: Column, bit: Column, i: Column) -> Column:
        # Either invert the lower bits of the first number or swap them with those of number i.
        change = F.when(has(x[i], bit), below(bit)).otherwise(x[0].bitwiseXOR(x[i]).bitwiseAND(below(bit)))
        return F.transform(x, lambda v, j: F.when((j == 0) | ((j == i) & ~has(x[i], bit)), v.bitwiseXOR(change)).otherwise(v))

    numbers = each(range(len(steps)))
    rotated = F.aggregate(each(range(bits - 1, 0, -1)), F.col("_x"), lambda x, bit: F.aggregate(numbers, x, lambda y, i: turned(y, bit, i)))
    gray = F.transform(numbers, lambda i: F.aggregate(F.slice("_x", 1, i + 1), F.lit(0), lambda total, v: total.bitwiseXOR(v)))
    last = F.col("_x")[len(steps) - 1]
    flips = F.aggregate(each(range(1, bits)), F.lit(0), lambda t, bit: F.when(has(last, bit), t.bitwiseXOR(below(bit))).otherwise(t))
    place = F.aggregate(
        each(range(bits - 1, -1, -1)),
        F.lit(0),
        lambda p, bit: F.aggregate(F.col("_x"), p, lambda q, v: q * 2 + F.getbit(v.bitwiseXOR(F.col("_flips")), bit).cast("int")),
    )
    cells = cells.withColumn("_x", F.array(*[F.col(c).cast("int") for c in steps])).withColumn("_x", rotated).withColumn("_x", gray)
    # A place that is known not to be null spares a filter that would work it out for every row.
    return cells.withColumn("_flips", flips).withColumn("_curve", F.coalesce(place, F.lit(0))).drop("_x", "_flips")


def ordered_number(column: str, kind: str) -> Column:
    """A number that keeps the order of a column's values; for texts, that of their first six bytes."""
    if kind == "string":
        start = F.rpad(F.hex(F.substring(F.col(column).cast("binary"), 1, 6)), 12, "0")
        return F.conv(start, 16, 10).cast("double")
    if kind == "date":
        return F.unix_date(column).cast("double")
    return F.col(column).cast("double")


def assign(rows: DataFrame, columns: Sequence[str], shards: int, key: str, bits: int = 4, part: int = 100_000) -> DataFrame:
    """Adds `shard` (from 0) and `slot`, the row's place in its shard (from 0, without gaps).
    Columns of these names are replaced.

    `columns` are the columns that readers filter by: numbers, texts, dates or times. The
    shards' row counts differ by one at most, so rows that are alike, even very many, are
    split where a shard is full. Null values come first in their column, NaN last. `key`
    orders the rows of a cell; rows may share it or have none.

    Rows of a cell with over `part` rows are numbered in parts, so that no task gets a whole
    large one. The table is read four times: three times for `columns` and `key` alone.
    """
    if not columns or len(columns) * bits > 16:
        raise ValueError("the grid may have 2**16 cells at most: use fewer columns or bits")
    kinds = dict(rows.dtypes)
    numbers = [ordered_number(c, kinds[c]) for c in columns]
    shares = [i / 2**bits for i in range(1, 2**bits)]
    total, *bounds = rows.agg(F.count(F.lit(1)), *[F.percentile_approx(n, shares, 1000) for n in numbers]).first()
    steps = [f"_step{i}" for i in range(len(columns))]
    stepped = [
        sum((F.when(number >= bound, 1).otherwise(0) for bound in sorted({b for b in own or () if b == b})), F.lit(0)).alias(step)
        for step, number, own in zip(steps, numbers, bounds, strict=True)
    ]
    names = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    keyed = rows.select(F.struct(*rows.columns).alias("_row"), F.col(key).alias("_key"), F.xxhash64(key).alias("_hash"), *stepped)

    # At most 2**16 cells, whatever the table's size.
    sizes = keyed.groupBy(*steps).agg(F.count(F.lit(1)).alias("_rows"))
    along = Window.orderBy("_curve").rowsBetween(Window.unboundedPreceding, -1)
    grid = with_curve(sizes, steps, bits).select(
        *steps, "_curve", F.coalesce(F.sum("_rows").over(along), F.lit(0)).alias("_before"), F.ceil(F.col("_rows") / part).alias("_parts")
    )
    dealt = keyed.join(F.broadcast(grid), steps).withColumn("_part", F.pmod("_hash", "_parts")).drop(*steps)
    inside = Window.partitionBy("_curve").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    part_sizes = dealt.groupBy("_curve", "_part").agg(F.count(F.lit(1)).alias("_rows"))
    starts = part_sizes.select("_curve", "_part", F.coalesce(F.sum("_rows").over(inside), F.lit(0)).alias("_skipped"))
    own = Window.partitionBy("_curve", "_part").orderBy("_key", F.xxhash64("_row"))
    numbered = dealt.withColumn("_number", F.row_number().over(own)).join(starts, ["_curve", "_part"])
    placed = numbered.withColumn("_place", F.col("_before") + F.col("_skipped") + F.col("_number") - 1)
    shard = placed.withColumn("shard", F.expr(f"cast(_place * {shards} div {max(total, 1)} as int)"))
    return shard.select(*[F.col("_row")[c].alias(c) for c in names], "shard", F.expr(f"_place - (shard * {total}L + {shards - 1}) div {shards}").alias("slot"))


def write(assigned: DataFrame, path: str) -> None:
    """Write each shard into a folder of its own, `shard=<number>`, with its rows in order."""
    assigned.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
