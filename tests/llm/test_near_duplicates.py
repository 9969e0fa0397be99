"""Near-duplicate documents and vectors, and top-k search, against brute force."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.rows import DOCS, no_docs, odd_docs, odd_texts, prose
from tillflow.llm import embeddings, inner_products, simhash
from tillflow.llm.buckets import split_large
from tillflow.llm.components import connected_components


def smallest_reachable(nodes: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def slow_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64(" ".join(r).encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 180)] + [(200, 200), (-5, 300), (300, -5), (None, 7)]
    table = spark.createDataFrame(links, "a bigint, b bigint").repartition(5)
    got = {r.node: r.component for r in connected_components(table).collect()}
    nodes = {n for link in links[:-1] for n in link}
    want = smallest_reachable(sorted(nodes), links[:-1])
    assert {n: got.get(n, n) for n in nodes} == want
    assert connected_components(table.limit(0)).count() == 0


def test_every_pair_of_a_large_bucket_meets_in_one_cell(spark):
    rows = spark.range(0, 60).select("id", F.when(F.col("id") < 50, 1).otherwise(F.col("id")).alias("bucket"))
    cells: dict[int, list] = {}
    for r in split_large(rows, "bucket", "id", 8).collect():
        cells.setdefault(r.cell, []).append((r.id, r.side))
    assert max(map(len, cells.values())) < 40
    met = [
        (min(a, b), max(a, b))
        for rows in cells.values()
        for n, (a, s) in enumerate(rows)
        for b, t in rows[n + 1 :]
        if s != t or not any(side for _, side in rows)
    ]
    assert sorted(met) == [(a, b) for a in range(50) for b in range(a + 1, 50)]


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_bit_sliced_distances(radius):
    rng = np.random.default_rng(radius)
    prints = np.repeat(rng.integers(0, 2**64, 30, dtype=np.uint64), 10)
    for _ in range(4):
        prints ^= np.where(rng.random(300) < 0.7, np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64), np.uint64(0))
    groups = np.sort(rng.integers(0, 3, 300))
    found = [pair for i, j in simhash.near_pairs(prints, groups, radius, step=64) for pair in zip(i.tolist(), j.tolist(), strict=True)]
    near = (np.bitwise_count(prints[:, None] ^ prints[None]) <= radius) & (groups[:, None] == groups[None])
    assert sorted(found) == [(a, b) for a, b in np.argwhere(near).tolist() if a < b]


def test_near_duplicate_documents_against_brute_force(spark):
    page = prose("en", 5, 400).split()
    texts = [" ".join([*page[:i], "changed", *page[i + 1 :]]) for i in range(0, 400, 5)]  # near copies that differ in a word
    texts += [prose("en", s, 30) for s in range(40)] * 2 + ["one two", "One  TWO", "", None]
    docs = spark.createDataFrame([(len(texts) - i, t) for i, t in enumerate(texts)], "doc_id bigint, text string").repartition(4)
    prints = {len(texts) - i: slow_fingerprint(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = smallest_reachable(sorted(prints), links)
    for limit in (4096, 16):
        got = {r.doc_id: r for r in simhash.near_duplicates(docs, limit=limit).collect()}
        assert {i: r.simhash % 2**64 for i, r in got.items()} == prints
        assert {i: r.component_id for i, r in got.items()} == want
    kept = simhash.keep_one(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_near_duplicates_of_odd_documents(spark):
    docs = odd_docs(spark)
    groups = simhash.near_duplicates(docs)
    got = {r.doc_id: r.component_id for r in groups.collect()}
    assert groups.count() == len(odd_texts())
    assert got[0] == got[1] == got[2] == 0 and got[6] == got[7] == 6 and got[None] is None
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(6) == 1 and 7 not in ids and ids.count(None) == 2
    assert simhash.keep_one(no_docs(spark)).count() == 0


def test_every_text_of_a_repeated_id_stays(spark):
    a, b, c = (prose("en", seed, 80) for seed in (1, 2, 3))
    rows = [(5, a), (5, b), (5, b), (7, b), (3, c), (5, c + " end"), (9, a)]
    docs = spark.createDataFrame([(i, t, None, None, None, None, None, None) for i, t in rows], DOCS)
    kept = sorted((r.doc_id, r.text) for r in simhash.keep_one(docs).collect())
    assert kept == sorted([(5, a), (5, b), (3, c)])


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, unit string, links int").repartition(3)


def near_vectors(seed: int, count: int, size: int = 64) -> list[list[float]]:
    """Groups of vectors about as near to each other as links need, and lone ones."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((8, size))
    noise = rng.standard_normal((count, size)) * rng.choice([0.05, 0.1, 0.14, 2.0], (count, 1))
    return np.float32(centres[rng.integers(0, 8, count)] + noise).tolist()


@pytest.mark.parametrize("limit", [2048, 20])
def test_near_duplicate_vectors_against_brute_force(spark, limit):
    found = near_vectors(1, 400)
    found[10] = found[11] = found[12]
    labels = [i % 2 for i in range(400)]
    labels[10] = labels[11] = labels[12] = 0
    got = {r.vec_id: r for r in embeddings.near_duplicates(vectors(spark, [(i, v, n, "u", 1) for i, (v, n) in enumerate(zip(found, labels, strict=True))]), limit=limit).collect()}
    units = np.array(found, float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = (units @ units.T >= 0.98) & np.equal.outer(labels, labels)
    np.fill_diagonal(near, False)
    assert near.sum() > 2000
    assert sum(r.n_links for r in got.values()) >= 0.99 * near.sum()
    assert all(r.n_links <= near[i].sum() for i, r in got.items())
    want = smallest_reachable(list(range(400)), [(a, b) for a, b in np.argwhere(near).tolist() if a < b])
    assert sum(got[i].component_id != want[i] for i in range(400)) <= 2
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


ODD_VECTORS = [
    (1, None, 0, None, None),
    (2, [0.0, 0.0], 0, None, None),
    (3, [1.0, None], 0, None, None),
    (4, [1.0, math.nan], 0, None, None),
    (5, [math.inf, 1.0], 0, None, None),
    (6, [1.0, 2.0], None, None, None),
    (7, [1.0, 2.0], 0, None, None),
    (8, [2.0, 4.0], 0, None, None),
    (8, [2.0, 4.0], 0, None, None),
    (None, [1.0, 2.0], 0, None, None),
    (9, [], 0, None, None),
    (10, [1.0, 2.0, 0.0], 0, None, None),
    (11, [1e30, 2e30], 0, None, None),
]


def test_odd_vectors(spark):
    table = vectors(spark, ODD_VECTORS)
    got = embeddings.near_duplicates(table).collect()
    assert len(got) == len(ODD_VECTORS)
    linked = {r.vec_id: (r.n_links, r.component_id) for r in got if r.n_links}
    assert linked == {7: (3, 7), 8: (3, 7), 11: (3, 7)}
    assert all(r.kept for r in got if not r.n_links)
    assert embeddings.near_duplicates(table.limit(0)).count() == 0


def test_top_inner_products_against_brute_force(spark):
    rng = np.random.default_rng(4)
    values = np.float32(rng.integers(-6, 7, (300, 12)) / 256)  # small whole numbers, so that many scores tie
    values[7] *= 20
    table = vectors(spark, [(i, v, 0, None, None) for i, v in enumerate(values.tolist())])
    whole = np.floor(256 * values.astype(float)).astype(int)
    want = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        want += [(q, n, i, int(scores[i])) for n, i in enumerate(best, 1)]
    for blocks in ({}, {"block": 64, "query_block": 4}):
        got = inner_products.top_inner_products(table, F.col("vec_id") % 50 == 0, lead=4, **blocks)
        assert sorted(map(tuple, got.collect())) == want


def test_many_queries_take_bounded_memory():
    rng = np.random.default_rng(5)
    whole = rng.integers(-200, 200, (2000, 64)).astype(float)
    order = np.argsort(-np.linalg.norm(whole, axis=1), kind="stable")
    searcher = inner_products.Searcher(np.arange(2000), whole, np.eye(64), 5, 16)
    tracemalloc.start()
    searcher.search(order, whole[order])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500e6
    scores = whole @ whole.T
    np.fill_diagonal(scores, -np.inf)
    assert np.array_equal(searcher.scores, -np.sort(-scores, axis=1)[:, :5])


def test_top_inner_products_of_odd_vectors(spark):
    table = vectors(spark, [*ODD_VECTORS[:-1], (100, [1.0, 1.0], 0, None, None)])
    got = inner_products.top_inner_products(table, F.col("vec_id") % 50 == 0)
    unit = 256 * 256
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [
        (100, 1, 8, 6 * unit),
        (100, 2, 6, 3 * unit),
        (100, 3, 7, 3 * unit),
        (100, 4, 10, 3 * unit),
        (100, 5, 2, 0),
    ]
    assert inner_products.top_inner_products(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    with pytest.raises(ValueError, match="factor"):
        inner_products.top_inner_products(vectors(spark, [*ODD_VECTORS, (100, [1.0, 1.0], 0, None, None)]), F.col("vec_id") % 50 == 0)
