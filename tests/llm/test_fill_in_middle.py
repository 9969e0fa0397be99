"""Fill-in-middle texts: the arrangement against a plain one, and the way back."""

from __future__ import annotations

import hashlib

import pytest

from tests.llm.rows import DOCS, no_docs, odd_texts
from tillflow.llm import fill_in_middle


def arranged(doc_id: int | None, text: str | None, plain: int = 10, suffix_first: int = 20) -> tuple:
    """The form, cuts and training text of a document, worked out in one go."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 100 - plain:
        return "plain", None, None, text
    prefix, middle, suffix = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    if h[3] % 100 < suffix_first:
        return "spm", a, b - a, suffix + prefix + middle
    return "psm", a, b - a, prefix + suffix + middle


@pytest.fixture()
def rows() -> list[tuple]:
    marked = [(70, "a <M> b", None, None, None, None, None, None), (71, "<P>", None, None, None, None, None, None)]
    return odd_texts() + marked + [(100 + i, f"née 𝄞 {i} " * (i % 7), "fr", None, None, None, None, None) for i in range(200)]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("piece", [fill_in_middle.PIECE, 5000])
def test_digests_against_plain_arrangement(spark, rows, piece, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "PIECE", piece)
    got = fill_in_middle.digests(spark.createDataFrame(rows, DOCS).repartition(3))
    want = []
    for doc_id, text, *_ in rows:
        form, prefix, middle, output = arranged(doc_id, text)
        want.append((doc_id, len(text or ""), form, prefix, middle, digest(output), digest(text or "")))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert {r[2] for r in want} == {"plain", "psm", "spm"}


def test_texts_and_the_way_back(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    made = fill_in_middle.transform(docs, plain=0, suffix_first=50)
    want = [(i, *(arranged(i, t, 0, 50)[n] for n in (0, 3))) for i, t, *_ in rows]
    assert sorted(map(tuple, made.collect()), key=repr) == sorted(want, key=repr)
    back = sorted(map(tuple, fill_in_middle.restore(made).collect()), key=repr)
    assert back == sorted(((i, t or "") for i, t, *_ in rows), key=repr)
    assert fill_in_middle.digests(no_docs(spark)).count() == fill_in_middle.transform(no_docs(spark)).count() == 0
