"""Rows in shards of equal size along a Hilbert curve."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import no_docs, odd_docs
from tillflow.llm import hilbert_shards


@pytest.mark.parametrize(("columns", "bits"), [(2, 3), (3, 4), (3, 2), (1, 4), (2, 1)])
def test_curve_visits_neighbouring_cells(spark, columns, bits):
    steps = [f"s{i}" for i in range(columns)]
    cells = spark.range(2 ** (columns * bits)).select(*[(F.shiftright("id", bits * i) % 2**bits).alias(s) for i, s in enumerate(steps)])
    path = hilbert_shards.with_curve(cells, steps, bits).orderBy("_curve").collect()
    assert [r["_curve"] for r in path] == list(range(len(path)))
    assert all(sum(abs(a[s] - b[s]) for s in steps) == 1 for a, b in zip(path, path[1:], strict=False))


def slots(rows) -> dict[int, list[int]]:
    found = defaultdict(list)
    for r in rows:
        found[r.shard].append(r.slot)
    return {shard: sorted(own) for shard, own in sorted(found.items())}


def test_shards_are_even_and_narrow(spark, scratch):
    # Half of the rows share one site; a part holds fewer rows than the busiest cells.
    rows = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 2 == 0, "site0").otherwise(F.concat(F.lit("site"), F.pmod(F.xxhash64("id"), F.lit(40)))).alias("site"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1000)).alias("length"),
        F.date_add(F.lit("2025-01-01"), F.pmod(F.hash("id"), F.lit(365))).alias("day"),
    )
    got = hilbert_shards.assign(rows, ["site", "length", "day"], 70, "doc_id", part=100).cache()
    found = slots(got.collect())
    assert list(found) == list(range(70)) and all(own == list(range(len(own))) for own in found.values())
    assert {len(own) for own in found.values()} == {85, 86}
    assert got.drop("shard", "slot").exceptAll(rows).count() == 0
    spans = got.groupBy("shard").agg(*[F.struct(F.min(c), F.max(c)).alias(c) for c in ("site", "length")]).collect()
    assert sum(r.length[0] <= 500 <= r.length[1] for r in spans) < 35
    assert sum(r.site[0] <= "site7" <= r.site[1] for r in spans) < 35
    hilbert_shards.write(got, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").where("shard = 3").count() == len(found[3])


def test_odd_rows(spark):
    docs = odd_docs(spark)
    clashing = docs.withColumns({"_row": F.lit(1), "shard": F.lit("x"), "_step0": F.lit(None), "length": F.when(F.col("doc_id") > 5, float("nan")).otherwise(1.5)})
    got = hilbert_shards.assign(clashing, ["lang", "length", "n_chars"], 4, "doc_id", part=2)
    found = slots(got.collect())
    assert sorted(map(len, found.values())) == [4, 4, 4, 4] and all(own == list(range(len(own))) for own in found.values())
    assert got.select("doc_id", "text").exceptAll(docs.select("doc_id", "text")).count() == 0
    assert hilbert_shards.assign(no_docs(spark), ["lang", "n_chars"], 4, "doc_id").count() == 0
    few = hilbert_shards.assign(docs.where("doc_id = 50"), ["lang"], 4, "doc_id").collect()
    assert [(r.shard, r.slot) for r in few] == [(0, 0)]
    with pytest.raises(ValueError, match="cells"):
        hilbert_shards.assign(docs, ["lang", "source", "n_chars"], 4, "doc_id", bits=6)
