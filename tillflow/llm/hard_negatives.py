"""Hard negatives for contrastive training: vectors of another label that score close to a
positive, but not too close.

Scores are exact inner products of whole numbers, computed in a residue number system.
The components are taken modulo a few small primes and the matrices multiplied in float32
for each of them, where every sum stays below 2**24 and thus exact. The Chinese remainder
theorem gives the signed score back from its residues.
"""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillflow.llm.batches import filled_matrix
from tillflow.sources.warehouse import scratch_root

# Columns multiplied at a time, and the largest prime: 64 products of residues up to 511
# and one more residue stay below 2**24.
COLUMNS = 64
LARGEST_PRIME = 1021
# Scores held at a time in a task.
SCORES = 1 << 22
NONE = np.iinfo(np.int64).min


def primes_for(bound: int) -> list[int]:
    """The largest allowed primes, as many as tell all whole numbers from -bound to bound apart."""
    found, product = [], 1
    for n in range(LARGEST_PRIME, 2, -2):
        if product > 2 * bound:
            break
        if all(n % d for d in range(3, isqrt(n) + 1, 2)):
            found.append(n)
            product *= n
    return found


def _balanced(values: np.ndarray, prime: int) -> np.ndarray:
    """Each whole number less its nearest multiple of the prime."""
    return values - prime * np.rint(values / np.float32(prime))


def residues(matrix: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """A matrix of whole numbers modulo each prime, as float32."""
    return [_balanced(np.fmod(matrix, prime).astype(np.float32), prime) for prime in primes]


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of two matrices, given by their residues, as 64-bit integers."""
    digits: list[np.ndarray] = []
    for a, b, prime in zip(left, right, primes, strict=True):
        total = np.zeros((len(a), len(b)), np.float32)
        for at in range(0, a.shape[1], COLUMNS):
            total += a[:, at : at + COLUMNS] @ b[:, at : at + COLUMNS].T
            total = _balanced(total, prime)
        total = _balanced(total, prime)
        # A score is digit 0 + prime 0 * (digit 1 + prime 1 * (digit 2 + ...)).
        for digit, smaller in zip(digits, primes, strict=False):
            inverse = pow(smaller, -1, prime)
            total = _balanced((total - digit) * np.float32(inverse - prime if inverse > prime // 2 else inverse), prime)
        digits.append(total)
    scores = np.zeros(digits[0].shape, np.int64)
    for digit, prime in zip(reversed(digits), reversed(primes), strict=True):
        scores = scores * prime + digit.astype(np.int64)
    return scores


def highest(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k highest allowed scores of each row; ties go to the first columns."""
    if scores.shape[1] > k:
        worst = np.partition(np.where(allowed, scores, NONE), -k, axis=1)[:, -k]
        allowed = allowed & (scores >= worst[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def _share(score: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """That percentage of whole scores, rounded down and up, without leaving 64 bits."""
    hundreds, rest = np.divmod(score, 100)
    return hundreds * percent + rest * percent // 100, hundreds * percent - (-rest * percent // 100)


def whole_vectors(vectors: DataFrame, factor: int) -> DataFrame:
    """(vec_id, label, v array<double>) with components floor(factor * x), of the rows that take part."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * factor).cast("double"))
    valid = vectors.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    row = F.max(F.struct(values.alias("v"), F.col("label").cast("bigint").alias("label")))
    return valid.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(row.alias("_row")).select("vec_id", "_row.label", "_row.v")


def _dealt(rows: DataFrame, column: str, blocks: int, seed: int) -> DataFrame:
    """Rows with a block number from a hash of their vec_id."""
    return rows.withColumn(column, F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(blocks)).cast("int"))


def _everywhere(rows: DataFrame, column: str, blocks: int) -> DataFrame:
    """Each row once for every block. New names keep a table apart from itself in a join."""
    copied = rows.withColumn(column, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return copied.select(*[F.col(c).alias(c) for c in copied.columns])


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    factor: int = 256,
    block: int = 65_536,
) -> DataFrame:
    """(anchor_id, positive_id, rank from 1, negative_id, positive_score, negative_score).

    `vectors` has vec_id, embedding and label; `is_anchor` is a condition on vec_id. An
    anchor's positives are the other vectors of its label with the highest scores. For each
    of them, the negatives are the vectors of other labels with the highest scores between
    window[0] and window[1] percent of the positive's. Ties go to the smaller vec_id; where
    there are fewer, all are returned. A positive with a negative score has no negatives.

    Scores are inner products of the integers floor(factor * x). Shorter vectors count as
    filled up with zeros. Rows with a null vec_id, label or vector, or with a null, NaN or
    infinite component, take no part; rows that repeat a vec_id count once, with the largest
    vector. ValueError if scores could leave 62 bits.

    A task holds one block of anchors and one of all rows, so its memory doesn't grow with
    the table.
    """
    spark = vectors.sparkSession
    scratch_root(spark)
    rows = whole_vectors(vectors, factor).checkpoint(eager=True)
    length = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    count, anchors, width, longest = rows.agg(F.count(F.lit(1)), F.count_if(is_anchor), F.max(F.size("v")), F.max(length)).first()
    out = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    if not anchors:
        return spark.createDataFrame([], out)
    if longest >= 2.0**62:
        raise ValueError("the vectors are too long for exact 64-bit scores: use a smaller factor")
    primes = primes_for(int(longest * 1.001) + 1)
    blocks, anchor_blocks = max(-(-count // block), spark.sparkContext.defaultParallelism), -(-anchors // block)
    asked = _dealt(rows.where(is_anchor), "_anchors", anchor_blocks, 1)
    others = _everywhere(_dealt(rows, "_block", blocks, 2), "_anchors", anchor_blocks)

    def meet(asked: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """A search in every pair of a block of anchors and one of all rows."""
        pairs = _everywhere(asked, "_block", blocks).groupBy("_anchors", "_block")
        return pairs.cogroup(others.groupBy("_anchors", "_block")).applyInArrow(search, schema)

    def scored(asked: pa.Table, others: pa.Table):
        """Slices of anchors, with the scores of all others, which come in order of vec_id."""
        others = others.sort_by("vec_id").combine_chunks()
        right = residues(filled_matrix(others["v"], width), primes)
        few = max(1, SCORES // max(1, len(others)))
        for at in range(0, len(asked) if len(others) else 0, few):
            some = asked.slice(at, few).combine_chunks()
            scores = exact_products(residues(filled_matrix(some["v"], width), primes), right, primes)
            yield some, others["vec_id"].to_numpy(), np.equal.outer(some["label"].to_numpy(), others["label"].to_numpy()), scores

    def table(parts: list[list[np.ndarray]], names: list[str]) -> pa.Table:
        columns = map(np.concatenate, zip(*parts, strict=True)) if parts else [np.zeros(0, np.int64)] * len(names)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names)

    def closest(asked: pa.Table, others: pa.Table) -> pa.Table:
        parts = []
        for some, ids, same, scores in scored(asked, others):
            own = some["vec_id"].to_numpy()
            row, column = highest(scores, same & (own[:, None] != ids), positives)
            parts.append([own[row], ids[column], scores[row, column]])
        return table(parts, ["vec_id", "positive_id", "positive_score"])

    def within(asked: pa.Table, others: pa.Table) -> pa.Table:
        parts = []
        for some, ids, same, scores in scored(asked, others):
            own, known = some["vec_id"].to_numpy(), some["_positives"].to_pylist()
            for n in range(positives):
                have = np.flatnonzero([len(p) > n for p in known])
                positive = np.array([known[i][n]["positive_id"] for i in have], np.int64)
                score = np.array([known[i][n]["positive_score"] for i in have], np.int64)
                low, high = _share(score, window[0])[1], _share(score, window[1])[0]
                near = scores[have]
                row, column = highest(near, ~same[have] & (near >= low[:, None]) & (near <= high[:, None]), negatives)
                parts.append([own[have[row]], positive[row], ids[column], score[row], near[row, column]])
        return table(parts, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    def ranked(found: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = meet(asked, closest, "vec_id bigint, positive_id bigint, positive_score bigint")
    kept = ranked(near, ["vec_id"], "positive_score", "positive_id", positives)
    each = kept.groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("_positives"))
    known = asked.join(each, "vec_id").checkpoint(eager=True)
    schema = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    hard = meet(known, within, schema)
    names = [field.split()[0] for field in out.split(", ")]
    return ranked(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(*names)
