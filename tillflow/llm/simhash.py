"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per hash bit of the text's word shingles, set where
over half of the hashes have it. Documents whose fingerprints differ in few bits
are linked, and linked documents form a group.

Fingerprints are compared bit-sliced. The fingerprints of a bucket are stored
vertically: plane b holds bit b of 64 fingerprints in one machine word. One
fingerprint is compared with 64 others at once by xor with each plane, and
carry-save counters keep all 64 distances. A block is abandoned once all its
distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.batches import group_starts, local_roots, map_batches, utf8, whole_groups
from tillflow.llm.buckets import by_cell, lookup, split_large
from tillflow.llm.components import connected_components
from tillflow.sources.warehouse import scratch_root

BITS = 64
SEED = 42


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of UTF-8 text: A-Z lower-cased, words split at ASCII white space,
    XXH64 of every run of `shingle` words. Fewer words form one shingle; no word gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), map(b" ".join, runs)), "<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        block = hashes[at : at + 65_536]
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, simhash bigint) of every document; a null text counts as empty."""

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            prints = np.array([fingerprint(t, shingle) for t in utf8(batch.column("text"))], np.uint64)
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "simhash"])

        return step

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id bigint, simhash bigint", start)


def near_pairs(prints: np.ndarray, groups: np.ndarray, radius: int, step: int = 1 << 15) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows i < j of the same group whose fingerprints differ in at most `radius` bits.
    `groups` is sorted. The pairs come in parts, each from `step` blocks of 64
    distances, as near copies can make very many."""
    starts = group_starts(groups)
    sizes = np.diff(starts)
    words = (sizes + 63) // 64
    first = np.repeat(np.cumsum(words) - words, sizes)
    place = np.arange(len(prints)) - np.repeat(starts[:-1], sizes)
    own = first + place // 64
    lanes = np.arange(64, dtype=np.uint64)
    slots = np.zeros((int(words.sum()), 64), np.uint64)
    slots[own, place % 64] = prints
    filled = np.zeros(slots.shape, np.uint64)
    filled[own, place % 64] = 1
    filled = np.bitwise_or.reduce(filled << lanes, axis=1)
    planes = [np.bitwise_or.reduce(((slots >> np.uint64(b)) & np.uint64(1)) << lanes, axis=1) for b in range(BITS)]
    row_of = np.zeros(slots.shape, np.int64)
    row_of[own, place % 64] = np.arange(len(prints))

    # Each fingerprint meets the words of its group from its own word on.
    meets = np.repeat(words, sizes) - place // 64
    ends = np.cumsum(meets)
    full = ~np.uint64(0)
    counters = max(1, int(radius).bit_length())
    offset = 2**counters - 1 - radius  # the counters overflow at a distance of radius + 1
    for at in range(0, int(ends[-1]), step):
        k = np.arange(at, min(at + step, int(ends[-1])))
        row = np.searchsorted(ends, k, side="right")
        word = own[row] + k - (ends[row] - meets[row])
        # Over the radius from the start: empty lanes, and in its own word the row itself and those before it.
        before = np.where(word == own[row], (np.uint64(2) << (place[row] % 64).astype(np.uint64)) - np.uint64(1), np.uint64(0))
        over = ~filled[word] | before
        value = prints[row]
        count = [np.full(len(k), full if offset >> c & 1 else 0, np.uint64) for c in range(counters)]
        for b in range(BITS):
            carry = planes[b][word] ^ (np.uint64(0) - ((value >> np.uint64(b)) & np.uint64(1)))
            for c in range(counters):
                count[c], carry = count[c] ^ carry, count[c] & carry
            over |= carry
            if b % 8 == 7:
                alive = over != full
                if not alive.all():
                    row, word, value, over = row[alive], word[alive], value[alive], over[alive]
                    count = [c[alive] for c in count]
                    if not len(row):
                        break
        if len(row):
            near = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            i, lane = np.nonzero(near)
            yield row[i], row_of[word[i], lane]


def band_masks(radius: int, agree: int) -> list[int]:
    """Masks of which any two fingerprints within the radius agree on at least one:
    of radius + agree blocks of bits, at most `radius` blocks can differ."""
    blocks = np.array_split(np.arange(BITS), radius + agree)
    unsigned = (sum(1 << int(b) for i in chosen for b in blocks[i]) for chosen in combinations(range(len(blocks)), agree))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in unsigned]


def _links(prints: DataFrame, radius: int, agree: int, limit: int) -> DataFrame:
    """Links (a, b) between representatives `rep` of distinct fingerprints, enough to
    connect all that are within the radius. In each cell every row is linked to the
    smallest one that it reaches there, so a dense cell gives no more links than rows."""
    masks = F.array(*[F.lit(m).cast("bigint") for m in band_masks(radius, agree)])
    banded = prints.select("rep", "simhash", F.posexplode(masks).alias("_band", "_mask")).select(
        "rep", "simhash", F.xxhash64("_band", F.col("simhash").bitwiseAND(F.col("_mask"))).alias("bucket")
    )

    def compare(batches):
        for table in whole_groups(batches, "cell"):
            rep, value, cell = (table[c].to_numpy() for c in ("rep", "simhash", "cell"))
            root = np.arange(len(rep))
            for i, j in near_pairs(value.view(np.uint64), cell, radius):
                root = local_roots(root, i, j)
            linked = np.flatnonzero(root != np.arange(len(rep)))
            if len(linked):
                yield pa.RecordBatch.from_arrays([pa.array(rep[linked]), pa.array(rep[root[linked]])], ["a", "b"])

    cells = by_cell(split_large(banded, "bucket", "rep", limit).select("rep", "simhash", "cell"), "rep")
    return cells.mapInArrow(compare, "a bigint, b bigint")


def _grouped(distinct: DataFrame, links: DataFrame) -> DataFrame:
    """(simhash, component_id): the smallest `rep` that a fingerprint reaches by links between them."""
    components = connected_components(links).withColumnRenamed("node", "rep")
    return distinct.join(components, "rep", "left").select("simhash", F.coalesce("component", "rep").alias("component_id"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, agree: int = 2, limit: int = 4096) -> DataFrame:
    """Every document's fingerprint and group: (doc_id, simhash bigint, component_id bigint).

    Documents are linked when their fingerprints differ in at most `radius` bits;
    component_id is the smallest doc_id that a document reaches, itself included.
    The search is exact: buckets hold the fingerprints that agree on `agree` of
    `radius + agree` blocks of bits. Two of five suit up to about a billion distinct
    fingerprints; three of six keep buckets small beyond that.

    Null and empty texts have fingerprint 0 and are linked like others. Equal
    fingerprints are compared once, so copies cost nothing more. Rows that share a
    doc_id count as one document. A row without doc_id gets its fingerprint and a
    null component_id, and links nothing.
    """
    scratch_root(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint(eager=True)
    by_print = prints.where("doc_id is not null").groupBy("simhash").agg(F.min("doc_id").alias("rep"))
    # A doc_id that occurs with several texts ties their fingerprints together.
    shared = prints.where("doc_id is not null").groupBy("doc_id").agg(F.min("simhash").alias("a"), F.max("simhash").alias("b")).where("a <> b")
    distinct = by_print.checkpoint(eager=True)
    links = _links(distinct, radius, agree, limit)
    if not shared.isEmpty():
        reps = distinct.select("simhash", "rep")
        repeated = prints.join(shared.select("doc_id"), "doc_id").join(reps, "simhash")
        links = links.union(repeated.select(F.col("doc_id").alias("a"), F.col("rep").alias("b")))
    grouped = _grouped(distinct, links).withColumnRenamed("simhash", "_print")
    joined = lookup(prints, "simhash", grouped, "_print", "left")
    return joined.select("doc_id", "simhash", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def keep_one(docs: DataFrame, shingle: int = 3, radius: int = 3, agree: int = 2, limit: int = 4096) -> DataFrame:
    """One document of each group of near duplicates, with all its columns: that with the
    smallest doc_id. The arguments are those of `near_duplicates`.

    Here, texts alone make the groups, so that a doc_id that occurs with different texts loses
    none of them. Rows without doc_id all stay."""
    scratch_root(docs.sparkSession)
    prints = fingerprints(docs, shingle).where("doc_id is not null").checkpoint(eager=True)
    distinct = prints.groupBy("simhash").agg(F.min("doc_id").alias("doc_id")).withColumn("rep", F.col("simhash")).checkpoint(eager=True)
    grouped = _grouped(distinct, _links(distinct, radius, agree, limit))
    chosen = distinct.join(grouped, "simhash").groupBy("component_id").agg(F.min(F.struct("doc_id", "simhash")).alias("first"))
    first = chosen.select("first.doc_id", F.col("first.simhash").alias("_fingerprint")).checkpoint(eager=True)

    # The ids to drop are few, so that Spark can broadcast them and leave the texts where they are.
    dropped = prints.select("doc_id").distinct().join(first, "doc_id", "left_anti")
    repeated = prints.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("doc_id")
    unnamed, named = docs.where("doc_id is null"), docs.where("doc_id is not null").join(dropped, "doc_id", "left_anti")
    if repeated.isEmpty():
        return named.select(*docs.columns).union(unnamed)

    def printed(column: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text or b"", shingle) for text in column], np.uint64).view(np.int64))

    several = named.join(repeated, "doc_id", "left_semi").withColumn("_fingerprint", F.pandas_udf(printed, "bigint")(F.col("text").cast("binary")))
    several = several.join(first, ["doc_id", "_fingerprint"], "left_semi").dropDuplicates(["_fingerprint"])
    return named.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(several.select(*docs.columns)).union(unnamed)
