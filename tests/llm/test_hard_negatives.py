"""Hard negatives and their exact scores, against plain integer products."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillflow.llm import hard_negatives

VECTORS = "vec_id bigint, embedding array<double>, label int, v string, _block int"


@pytest.mark.parametrize(("width", "size"), [(3, 5), (64, 255), (130, 70_000), (300, 30_000_000)])
def test_products_from_residues_are_exact(width, size):
    rng = np.random.default_rng(width)
    a, b = (rng.integers(-size, size + 1, (40, width)) for _ in range(2))
    a[0], b[0], b[1] = size, size, -size
    primes = hard_negatives.primes_for(width * size * size)
    found = hard_negatives.exact_products(*(hard_negatives.residues(m.astype(float), primes) for m in (a, b)), primes)
    assert np.array_equal(found, a @ b.T)


def mined(rows: list[tuple], every: int, positives: int, negatives: int) -> list[tuple]:
    """The same by plain loops over whole-number rows (vec_id, vector, label)."""
    found = []
    for anchor, v, label, *_ in rows:
        if anchor % every:
            continue
        order = sorted((-sum(int(x) * int(y) for x, y in zip(v, w, strict=True)), i, n) for i, w, n, *_ in rows)
        for score, positive, _ in [o for o in order if o[2] == label and o[1] != anchor][:positives]:
            near = [(s, i) for s, i, n in order if n != label and -30 * score <= -100 * s <= -90 * score][:negatives]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [65_536, 50])
def test_mined_rows_against_loops(spark, block):
    rng = np.random.default_rng(3)
    values = rng.integers(-3, 6, (300, 7))  # small whole numbers, so that many scores tie
    values[20:60] = values[10]
    rows = [(i, v, int(rng.integers(0, 3)), "x", 0) for i, v in enumerate(values.astype(float).tolist())]
    got = hard_negatives.mine(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0, 4, 6, factor=1, block=block)
    want = mined(rows, 20, 4, 6)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 200


def test_odd_vectors(spark):
    rows = [
        (0, [1.0, 1.0], 0, None, None),
        (1, [4.0, 4.0], 0, None, None),
        (2, [2.0, 2.0], 1, None, None),
        (2, [2.0, 2.0], 1, None, None),
        (3, [3.0], 1, None, None),
        (4, [3.0, 3.0], None, None, None),
        (5, [3.0, math.nan], 1, None, None),
        (6, [3.0, None], 1, None, None),
        (7, [math.inf, 0.0], 1, None, None),
        (8, None, 1, None, None),
        (None, [3.0, 3.0], 1, None, None),
        (9, [-1.0, -1.0], 1, None, None),
        (10, [], 1, None, None),
    ]
    table = spark.createDataFrame(rows, VECTORS)
    got = hard_negatives.mine(table, F.col("vec_id") == 0, factor=1)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 2, 8, 4), (0, 1, 2, 3, 8, 3)]
    assert hard_negatives.mine(table, F.col("vec_id") == 77).count() == hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0
    with pytest.raises(ValueError, match="factor"):
        hard_negatives.mine(table, F.col("vec_id") == 0, factor=2**31)
