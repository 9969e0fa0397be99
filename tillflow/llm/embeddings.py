"""Near-duplicate embeddings by lattice hashing.

A table projects unit vectors at random onto two blocks of eight dimensions and rounds
each block to the nearest point of the E8 lattice, whose cells are close to balls. Near
vectors mostly fall into the same cell. Where a vector lies close to a border, it is
also put into the neighbouring cell. Vectors that share a cell in any table are compared by
their cosine in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.batches import group_starts, local_roots, map_batches, whole_groups
from tillflow.llm.buckets import by_cell, split_large
from tillflow.llm.components import connected_components
from tillflow.sources.warehouse import scratch_root


def _even(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest and a next point of D8 (integers with an even sum) for rows of eight."""
    near = np.rint(x)
    gap = x - near
    order = np.argsort(-np.abs(gap), axis=1)
    rows = np.arange(len(x))
    turn = np.where(gap >= 0, 1.0, -1.0)
    odd = near.sum(1) % 2 != 0
    first, second = near.copy(), near.copy()
    one, two = order[:, 0], order[:, 1]
    first[rows[odd], one[odd]] += turn[rows[odd], one[odd]]
    # The next point: for an odd sum the second-worst coordinate turns instead, else the two worst do.
    second[rows, two] += turn[rows, two]
    second[rows[~odd], one[~odd]] += turn[rows[~odd], one[~odd]]
    return first, second


def e8_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows of eight: the nearest E8 point, a neighbouring one (both doubled, so that
    they are integers), and how much farther the neighbour is, in squared distance."""
    whole, half = _even(x), _even(x - 0.5)
    points = np.stack([*whole, *(h + 0.5 for h in half)], 1)
    distance = ((points - x[:, None, :]) ** 2).sum(2)
    order = np.argsort(distance, axis=1, kind="stable")[:, :2]
    rows = np.arange(len(x))[:, None]
    best = np.rint(2 * points[rows, order]).astype(np.int64)
    gaps = distance[rows, order]
    return best[:, 0], best[:, 1], gaps[:, 1] - gaps[:, 0]


def lattice_cells(units: np.ndarray, tables: int, scale: float, seed: int) -> np.ndarray:
    """Cell hashes of unit vectors, shape (rows, tables, 3): its own cell, and those next to it
    across the nearest border of either block."""
    rng = np.random.default_rng(seed)
    mix = rng.integers(1, 2**62, 17) * 2 + 1
    cells = np.empty((len(units), tables, 3), np.int64)
    for t in range(tables):
        plane = rng.standard_normal((units.shape[1], 16))
        parts = units @ plane * scale + rng.random(16)
        (a, a2, _), (b, b2, _) = e8_points(parts[:, :8]), e8_points(parts[:, 8:])
        ha, ha2, hb, hb2 = a @ mix[:8], a2 @ mix[:8], b @ mix[8:16], b2 @ mix[8:16]
        for k, (x, y) in enumerate(((ha, hb), (ha2, hb), (ha, hb2))):
            mixed = (x ^ (y * 31 + t * mix[16])) * mix[16]
            cells[:, t, k] = mixed ^ (mixed >> 29)
    return cells


def _linked(units: np.ndarray, cells: np.ndarray, side: np.ndarray, cell: int, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows to be compared in a cell that reach the cosine, and whether the pair is
    counted here: a pair that shares several cells is counted in the smallest."""
    ones = np.flatnonzero(side == 1)
    left = np.flatnonzero(side == 0) if len(ones) else np.arange(len(units))
    right = ones if len(ones) else left
    near = units[left] @ units[right].T >= least
    i, j = np.nonzero(near if len(ones) else np.triu(near, 1))
    i, j = left[i], right[j]
    counted = np.empty(len(i), bool)
    largest = np.iinfo(np.int64).max
    for at in range(0, len(i), 65_536):
        a, b = cells[i[at : at + 65_536]], cells[j[at : at + 65_536]]
        lowest = np.full(len(a), largest)
        for x in range(3):
            for y in range(3):
                lowest = np.minimum(lowest, np.where(a[:, :, x] == b[:, :, y], a[:, :, x], largest).min(1))
        counted[at : at + 65_536] = lowest == cell
    return i, j, counted


def near_duplicates(
    vectors: DataFrame, least: float = 0.98, tables: int = 8, scale: float = 0.75, seed: int = 1, limit: int = 2048
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Expects vec_id, embedding and label. Vectors of equal label and size are linked when
    their cosine is at least `least`. n_links counts the other vectors linked directly,
    component_id is the smallest vec_id reachable by links, and kept marks the vectors that
    are their own component_id. No link is below `least`. A pair just at 0.98 is found
    with a probability of over 99%, nearer ones almost surely.

    Equal vectors are compared once. Vectors that are null or all zero, hold a null, NaN or
    infinite component, or have no label or vec_id link with nothing and are kept.
    """
    scratch_root(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"), "label")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    valid = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = rows.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    distinct = rows.where("_valid").groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"))

    def hashed(batches):
        for batch in batches:
            found = np.array([np.asarray(v, float) for v in batch.column("embedding").to_pylist()] + [None], object)[:-1]
            sizes = np.array([len(v) for v in found])
            units, cells = [b""] * len(found), [b""] * len(found)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                matrix = np.stack(found[own])
                matrix = matrix / np.abs(matrix).max(1)[:, None]
                matrix = matrix / np.linalg.norm(matrix, axis=1)[:, None]
                for i, unit, at in zip(own, matrix, lattice_cells(matrix, tables, scale, seed), strict=True):
                    units[i], cells[i] = unit.tobytes(), at.tobytes()
            columns = [*(batch.column(c) for c in ("rep", "copies", "label")), pa.array(sizes, pa.int64()), pa.array(units), pa.array(cells)]
            columns.append(pa.array([np.unique(np.frombuffer(c, np.int64)) for c in cells], pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, ["rep", "copies", "label", "size", "unit", "cells", "own"])

    label = vectors.schema["label"].dataType.simpleString()
    schema = f"rep bigint, copies bigint, label {label}, size bigint, unit binary, cells binary, own array<bigint>"
    units = distinct.where("rep is not null").mapInArrow(hashed, schema).checkpoint(eager=True)
    spread = units.select("rep", "label", "size", F.explode("own").alias("lattice"))
    buckets = spread.select("rep", "lattice", F.xxhash64("label", "size", "lattice").alias("bucket"))
    met = split_large(buckets, "bucket", "rep", limit)
    cells = by_cell(met.join(units.select("rep", "copies", "unit", "cells"), "rep"), "rep")

    def compare(batches):
        for table in whole_groups(batches, "cell", 4096):
            rep, copies, cell, side, lattice = (table[c].to_numpy() for c in ("rep", "copies", "cell", "side", "lattice"))
            unit, own = table["unit"].to_pylist(), table["cells"].to_pylist()
            links, root = np.zeros(len(rep), np.int64), np.arange(len(rep))
            starts = group_starts(cell)
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                if b - a < 2:
                    continue
                matrix = np.frombuffer(b"".join(unit[a:b])).reshape(b - a, -1)
                hashes = np.frombuffer(b"".join(own[a:b]), np.int64).reshape(b - a, -1, 3)
                i, j, counted = _linked(matrix, hashes, side[a:b], lattice[a], least)
                if len(i):
                    np.add.at(links, a + i[counted], copies[a + j[counted]])
                    np.add.at(links, a + j[counted], copies[a + i[counted]])
                    root[a:b] = a + local_roots(np.arange(b - a), i, j)
            found = np.flatnonzero((links > 0) | (root != np.arange(len(rep))))
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (rep, links, rep[root])], ["rep", "links", "root"])

    linked = cells.mapInArrow(compare, "rep bigint, links bigint, root bigint").checkpoint(eager=True)
    groups = connected_components(linked.select(F.col("rep").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "rep")
    others = linked.groupBy("rep").agg(F.sum("links").alias("links"))
    known = distinct.join(others, "rep", "left").join(groups, "rep", "left").withColumn("_valid", F.lit(True))
    joined = rows.join(known, ["_valid", "label", "embedding"], "left")
    return joined.select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component", "rep", "vec_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
