"""Arrow batches in tasks: one step per batch, and whole groups of sorted rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Step = Callable[[pa.RecordBatch], pa.RecordBatch]


def map_batches(df: DataFrame, schema: str, start: Callable[[], Step], rows: int | None = None) -> DataFrame:
    """Apply a step to every Arrow batch, or to every `rows` rows of one. `start` runs once
    per task and returns the step, so tokenizers and models are built once, not per batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows or batch.num_rows or 1):
                yield step(batch.slice(at, rows))

    return df.mapInArrow(run, schema)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes, null as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def texts(column: pa.Array) -> list[str | None]:
    """The texts of a string column; bytes that aren't UTF-8 become replacement characters."""
    return [None if value is None else value.decode("utf-8", "replace") for value in column.cast(pa.binary()).to_pylist()]


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, rows: int = 65_536) -> Iterator[pa.Table]:
    """Rows sorted by `column`, regrouped into tables of at least `rows` rows
    (the last may be smaller) in which no group is cut.

    The memory needed is that of `rows` rows and the largest group, so callers
    bound the size of a group first (see `buckets.split_large`).
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        last = table[column][-1]
        cut = pc.index(table[column], last).as_py()
        if cut:
            yield table.slice(0, cut).combine_chunks()
        held, count = table.slice(cut).combine_chunks().to_batches(), table.num_rows - cut
    if count:
        yield pa.Table.from_batches(held).combine_chunks()


def group_starts(values: np.ndarray) -> np.ndarray:
    """Where the groups of a sorted array begin, and its length at the end."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1], True])


def local_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each row reaches, given that for all links so far (each row's own
    number without any) and further links (a, b)."""
    open_ = root[a] != root[b]
    a, b, root = a[open_], b[open_], root.copy()
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if np.array_equal(root, before):
            break
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    while not np.array_equal(root, root[root]):
        root = root[root]
    return root


def filled_matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """The rows of a list column as a matrix of doubles, filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    matrix = np.zeros((len(column), width))
    if len(column):
        sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
        matrix[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return matrix
