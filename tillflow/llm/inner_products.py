"""Exact top-k search by inner product over norm-sorted vectors.

Candidates are cut into blocks in descending order of length and rotated onto the
principal axes of all vectors, so that the first coordinates hold most of each product.
Products are summed up over a few axes at a time. What the axes left can add is at most the
product of the lengths left (Cauchy-Schwarz), so most candidates drop out on the way to a
query's k-th best score, and once the longest vector left can't reach it, a block is done.
Scores themselves are exact integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillflow.llm.batches import filled_matrix
from tillflow.sources.warehouse import scratch_root

# Products of integers are exact in doubles up to here.
EXACT = 2.0**53
# Coordinates of queries, and as many of candidates, that are multiplied out at once.
SLICE = 1 << 24


def quantized(vectors: DataFrame, factor: int = 256) -> DataFrame:
    """(vec_id, v array<double>) with components floor(factor * x), without rows that have no
    vec_id, no vector, or a null, NaN or infinite component. Rows that repeat a vec_id
    count once, with the largest vector."""
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * factor).cast("double"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    return valid.select(F.col("vec_id").cast("bigint"), values.alias("v")).groupBy("vec_id").agg(F.max("v").alias("v"))


def _axes(vectors: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all vectors, strongest first, from sums over all of them."""

    def gram(batches):
        total = np.zeros((width, width))
        for batch in batches:
            matrix = filled_matrix(batch.column("v"), width)
            scale = max(1.0, np.abs(matrix).max(initial=0.0))
            total += (matrix / scale).T @ (matrix / scale)
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(list(total))], ["i", "row"])

    sums = vectors.select("v").mapInArrow(gram, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "x"))
    total = np.zeros((width, width))
    for row in sums.groupBy("i", "j").agg(F.sum("x").alias("x")).collect():  # width x width numbers
        total[row.i, row.j] = row.x
    return np.linalg.eigh(total)[1][:, ::-1]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows of integers, as 64-bit integers."""
    if np.linalg.norm(a, axis=1).max(initial=0) * np.linalg.norm(b, axis=1).max(initial=0) < EXACT:
        return np.einsum("ij,ij->i", a, b).astype(np.int64)
    return np.einsum("ij,ij->i", a.astype(np.int64), b.astype(np.int64))


class Searcher:
    """The k best candidates of each query of a block, over blocks of candidates."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, axes: np.ndarray, k: int, lead: int):
        self.ids, self.queries, self.axes, self.k, self.lead = ids, queries, axes, k, lead
        self.turned, self.left = self._rotated(queries)
        self.norms = np.linalg.norm(queries, axis=1)
        self.scores = np.full((len(ids), k), np.iinfo(np.int64).min)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def _rotated(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Coordinates on the axes, and the length that is left after each `lead` of them."""
        turned = vectors @ self.axes
        steps = range(self.lead, turned.shape[1] + self.lead, self.lead)
        return turned, np.stack([np.linalg.norm(turned[:, at:], axis=1) for at in steps], axis=1) if steps else np.zeros((len(turned), 0))

    def search(self, ids: np.ndarray, vectors: np.ndarray, step: int = 2048) -> None:
        """Take in candidates, sorted by descending length."""
        norms = np.linalg.norm(vectors, axis=1)
        turned, left = self._rotated(vectors)
        few = max(1, SLICE // (step * max(1, vectors.shape[1])))
        for at in range(0, len(ids), step):
            slack = 1e-9 * self.norms * norms[at] + 1e-6
            reach = np.flatnonzero(self.norms * norms[at] + slack >= self.scores[:, -1])
            if not len(reach):
                break
            part = slice(at, at + step)
            for own in (reach[i : i + few] for i in range(0, len(reach), few)):
                q, c = self._open(own, turned[part], left[part], slack[own, None])
                q, c = own[q], c + at
                other = self.ids[q] != ids[c]
                q, c = q[other], c[other]
                self._keep(q, ids[c], _products(self.queries[q], vectors[c]))

    def _open(self, own: np.ndarray, turned: np.ndarray, left: np.ndarray, slack: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of these queries and candidates that may be among the best."""
        least = self.scores[own, -1:] - slack
        total = np.zeros((len(own), len(turned)))
        for n in range(left.shape[1]):
            axes = slice(n * self.lead, (n + 1) * self.lead)
            total += self.turned[own, axes] @ turned[:, axes].T
            open_ = total + np.outer(self.left[own, n], left[:, n]) >= least
            if np.count_nonzero(open_) * 32 < open_.size:
                return np.nonzero(open_)
        if len(turned) > self.k + 1:  # one of them may be the query itself
            least = np.maximum(least, np.partition(total, -self.k - 1, axis=1)[:, [-self.k - 1]] - 2 * slack)
        return np.nonzero(total >= least)

    def _keep(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge new scores with the best so far; ties go to the smaller id."""
        touched = np.unique(query)
        held = np.repeat(touched, self.k)
        query = np.r_[query, held]
        ids, scores = np.r_[ids, self.found[touched].ravel()], np.r_[scores, self.scores[touched].ravel()]
        order = np.lexsort((ids, ~scores, query))  # ~x falls as x grows, for every integer
        query, ids, scores = query[order], ids[order], scores[order]
        first = np.searchsorted(query, touched)
        take = first[:, None] + np.arange(self.k)
        self.found[touched], self.scores[touched] = ids[take], scores[take]


def top_inner_products(
    vectors: DataFrame, is_query, k: int = 5, factor: int = 256, lead: int = 16, query_block: int = 65_536, block: int = 16_384
) -> DataFrame:
    """Each query's k best other vectors: query_id, rank (from 1), vec_id, score.

    `is_query` is a condition on vec_id. Scores are inner products of the integers
    floor(factor * x); ties go to the smaller vec_id; queries with fewer than k others get
    all of them. Shorter vectors count as filled up with zeros. Vectors that are null or
    hold a null, NaN or infinite component take no part. ValueError if scores could leave 62 bits.

    Every block of queries meets every block of candidates in a task of its own, which
    holds one of each. The best scores among the longest vectors come first and bound the
    search in all blocks.
    """
    scratch_root(vectors.sparkSession)
    length = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    blocks = max(-(-vectors.count() // block), vectors.sparkSession.sparkContext.defaultParallelism)
    by_length = quantized(vectors, factor).withColumn("length", length).repartitionByRange(blocks, F.desc("length"), "vec_id")
    rows = by_length.withColumn("_block", F.spark_partition_id()).checkpoint(eager=True)
    count, queries, width, most = rows.agg(F.count(F.lit(1)), F.count_if(is_query), F.max(F.size("v")), F.max("length")).first()
    schema = "query_id bigint, vec_id bigint, score bigint"
    if not queries or count < 2:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    if most >= 2.0**62:
        raise ValueError("the vectors are too long for exact 64-bit scores: use a smaller factor")
    axes = _axes(rows, width)
    query_blocks = -(-queries // query_block)
    longest = rows.orderBy(F.desc("length"), "vec_id").limit(block // 16).withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = rows.where(is_query).withColumn("_queries", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_blocks)).cast("int"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    each = F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
    dealt = (
        asked.select(F.lit(0).alias("_kind"), "vec_id", "v", "length", "_queries", everywhere.alias("_block"))
        .union(longest.select(F.lit(1), "vec_id", "v", "length", each, "_block"))
        .union(rows.select(F.lit(2), "vec_id", "v", "length", each, "_block"))
    )

    def search(table: pa.Table) -> pa.Table:
        kind = table["_kind"].to_numpy()
        ids, matrix = table["vec_id"].to_numpy(), filled_matrix(table["v"], width)
        order = np.lexsort((ids, -table["length"].to_numpy()))
        asks = np.flatnonzero(kind == 0)
        found = Searcher(ids[asks], matrix[asks], axes, k, lead)
        long, own = (order[kind[order] == n] for n in (1, 2))
        found.search(ids[long], matrix[long])
        own = own[~np.isin(ids[own], ids[long])]
        found.search(ids[own], matrix[own])
        real = found.scores.ravel() != np.iinfo(np.int64).min
        columns = [np.repeat(found.ids, k)[real], found.found.ravel()[real], found.scores.ravel()[real]]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    best = dealt.groupBy("_queries", "_block").applyInArrow(search, schema).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
