"""Token ids, packed matrices and pieces: exact round trips and whole results."""

from __future__ import annotations

import os
import random
import sys
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import no_docs, odd_docs, odd_texts
from tillflow.llm import length_buckets, sentencepiece_ids, token_matrices, word_ids

ODD = ["", "  a b\tc ", "é é É́ x", "ΑΣ ΟΔΟΣ", "don't WE'LL 's", "1234 a1b2", "a\x1cb \x85 z", "İx ŒUVRE ÿ×÷", "l’été ¿qué?", "<|endoftext|> a<|endoftext|>b"]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return word_ids.read_vocabulary()


def whole_ids(vocabulary: str, text: str | None) -> list[int]:
    return [*Tokenizer.from_str(vocabulary).encode(text or "", add_special_tokens=False).ids, 1]


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def test_ids_of_words_are_the_ids_of_the_text(spark, data_dir, vocabulary):
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    encoder, tokenizer = word_ids.WordIds(vocabulary), Tokenizer.from_str(vocabulary)
    for text in texts + ODD:
        assert unpacked(encoder.encode(text.encode())) == tokenizer.encode(text, add_special_tokens=False).ids, text[:50]


def test_pieces_put_each_document_together(spark, vocabulary):
    pieces = length_buckets.decompose(odd_docs(spark), vocabulary, longest=64).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.length in (1, 2, 4, 8, 16, 32, 64) and p.offset == 0 and len(p.ids) == 4 * p.length for p in pieces)
    by_doc = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        by_doc[p.doc_id].append(p)
    for doc_id, text, *_ in odd_texts():
        if doc_id not in (6, None):  # these occur more than once
            own = by_doc[doc_id]
            ids = [i for p in own for i in unpacked(p.ids)]
            assert ids == whole_ids(vocabulary, text) and {p.doc_tokens for p in own} == {len(ids)}
            assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)]).tolist()[:-1]
    assert length_buckets.decompose(no_docs(spark), vocabulary).count() == 0
    with pytest.raises(ValueError):
        length_buckets.decompose(no_docs(spark), vocabulary, longest=100)


def test_best_fit_against_a_plain_search():
    rng = random.Random(1)
    for _ in range(200):
        width = rng.choice([1, 2, 7, 64, 100])
        lengths = [rng.randint(1, width) for _ in range(rng.randint(0, 60))]
        free: list[int] = []
        for size in sorted(lengths, reverse=True):
            fits = [(room, i) for i, room in enumerate(free) if room >= size]
            if fits:
                free[min(fits)[1]] -= size
            else:
                free.append(width - size)
        rows = token_matrices.best_fit(lengths, width)
        assert sorted(width - sum(lengths[i] for i in row) for row in rows) == sorted(free)
        assert sorted(i for row in rows for i in row) == list(range(len(lengths)))


def test_matrices_hold_every_document_once(spark, vocabulary):
    rows = token_matrices.pack(odd_docs(spark), vocabulary, width=256, window=5000).collect()
    found = defaultdict(list)
    for row in rows:
        ids, positions = unpacked(row.ids), unpacked(row.positions)
        assert len(ids) == len(positions) == 256 and row.cu_seqlens[-1] == row.tokens and not any(ids[row.tokens :])
        for segment, a, b in zip(row.segments, row.cu_seqlens[:-1], row.cu_seqlens[1:], strict=True):
            assert positions[a:b] == list(range(b - a)) and segment.length == b - a
            found[segment.doc_id].append((segment.start, ids[a:b]))
    for doc_id, text, *_ in odd_texts():
        if doc_id not in (6, None):
            assert [i for _, part in sorted(found[doc_id]) for i in part] == whole_ids(vocabulary, text)
    assert sum(len(part) for _, part in found[6]) == 2 * len(whole_ids(vocabulary, odd_texts()[6][1]))
    assert token_matrices.pack(no_docs(spark), vocabulary).count() == 0


def test_sentencepiece_parity_and_round_trip(spark, data_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_ids.PIECE_MODEL)
    model = sentencepiece_ids.read_model(path)
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    pieces = sentencepiece_ids.SentencePieceIds(model)
    marks = [" ", "  a   b  ", "▁x", "a▁b", "\n\n x\t y", "日本語 テスト 😀", "<s> a </s>", "<0x0A>", "a" * 300, "\x00 \x01"]
    pieces.verify(path, texts + ODD + marks)
    assert [pieces.decode(ids) for ids in pieces.encode(texts + ODD)] == texts + ODD
    with pytest.raises(ValueError):
        pieces.verify(path, [" " * 40 + "x"])

    decoded = sentencepiece_ids.decode(sentencepiece_ids.encode(odd_docs(spark), model), model).collect()
    assert sorted((r.doc_id or -1, r.text) for r in decoded) == sorted((i or -1, t or "") for i, t, *_ in odd_texts())
    assert sentencepiece_ids.encode(no_docs(spark), model).count() == 0


def test_sentencepiece_work_in_python_does_not_grow_with_the_words():
    """Texts in which each word is new take no more Python steps than short ones. The words are made up for the test."""
    pieces = sentencepiece_ids.SentencePieceIds(sentencepiece_ids.read_model())

    def calls(words: int) -> int:
        text, seen = " ".join(f"w{i}x{i * 7}" for i in range(words)), []
        sys.setprofile(lambda frame, event, arg: seen.append(event))
        try:
            pieces.encode([text])
        finally:
            sys.setprofile(None)
        return len(seen)

    assert calls(5000) == calls(5)


def test_unigram_models_are_rebuilt_with_their_scores():
    """A small unigram model, written as a model file would have it."""

    def field(number: int, value: bytes | int) -> bytes:
        return bytes([number << 3 | 2, len(value)]) + value if isinstance(value, bytes) else bytes([number << 3, value])

    def piece(text: str, score: float, kind: int) -> bytes:
        return field(1, field(1, text.encode()) + bytes([2 << 3 | 5]) + np.float32(score).tobytes() + field(3, kind))

    listed = [("<unk>", 0, 2), ("▁", -3, 1), ("a", -3, 1), ("b", -3, 1), ("▁a", -2, 1), ("ab", -2.5, 1), ("▁ab", -9, 1)]
    model = b"".join(piece(*p) for p in listed) + field(2, field(3, 1)) + field(3, field(3, 1) + field(4, 0))
    pieces = sentencepiece_ids.SentencePieceIds(model)
    assert pieces.encode(["ab a", "aab", None]) == [[4, 3, 4], [4, 5], []]
    assert pieces.decode([4, 3, 4]) == "ab a"
