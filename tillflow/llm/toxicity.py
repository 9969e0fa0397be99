"""Toxicity categories by a classifier chain.

Categories are predicted one after the other by linear models over words and word
beginnings. Each model also gets the probabilities of the categories before it. It is
trained with out-of-fold predictions of those, so that it learns from probabilities as
unsure as those it will meet.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.batches import map_batches, texts
from tillflow.llm.linear import Classifier, Features, fit, softmax
from tillflow.llm.sampling import draw, texts_of

_EDGES = string.punctuation + string.digits
MEMO_WORDS = 500_000


def word_parts(word: str) -> list[str]:
    """The word without marks at its edges, marked by a final space, and its beginnings of
    4 to 8 letters, which compounds and inflected forms share."""
    bare = word.strip(_EDGES)
    return [bare + " ", bare[:4], bare[:5], bare[:6], bare[:7], bare[:8]][: max(1, len(bare) - 2)] if bare else []


class Words(dict):
    """Feature numbers by word; words without any share one empty tuple."""

    def __init__(self, numbers: dict[str, int]):
        super().__init__()
        self._numbers = numbers

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = tuple(self._numbers[p] for p in word_parts(word) if p in self._numbers)
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = found
        return found

    def of(self, text: str | None) -> dict[int, float]:
        """How dense each part is: 0 without it, near 1 from one word in fifty on."""
        words = (text or "").lower().split()
        counts = Counter(chain.from_iterable(filter(None, map(self.__getitem__, words))))
        return {number: min(1.0, 50 * n / (len(words) + 50)) for number, n in counts.items()}


@dataclass(frozen=True)
class ToxicityModel:
    categories: tuple[str, ...]
    numbers: dict[str, int]
    models: tuple[Classifier, ...]

    def probabilities(self, rows: Features) -> np.ndarray:
        """One column per category, in the order of the chain."""
        known = np.zeros((len(rows.starts) - 1, 0))
        for model in self.models:
            known = np.hstack([known, softmax(model.scores(rows, _log_odds(known)))[:, 1:]])
        return known


def _log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 0.01, 0.99)
    return np.log(p / (1 - p))


def choose_features(documents: Sequence[str], marked: np.ndarray, most: int, least: int = 5) -> dict[str, int]:
    """The word parts whose presence tells most about any category, by the log-likelihood
    ratio, among those in at least `least` documents."""
    known = cache(word_parts)
    parts = [set(chain.from_iterable(map(known, set(t.lower().split())))) for t in documents]
    total = Counter(p for own in parts for p in own)
    common = [(part, n) for part, n in total.items() if n >= least]
    best: dict[str, float] = {}
    for labels in marked.T:
        known_labels = labels[~np.isnan(labels)]
        if not 0 < known_labels.sum() < len(known_labels):
            continue
        inside = Counter(p for own, label in zip(parts, labels, strict=True) if label == 1 for p in own)
        unlabelled = Counter(p for own, label in zip(parts, labels, strict=True) if np.isnan(label) for p in own)
        share = known_labels.mean()
        for part, n in common:
            k, n = inside[part], n - unlabelled[part]
            if n < least:
                continue
            told = sum(x * math.log(x / (n * s)) for x, s in ((k, share), (n - k, 1 - share)) if x)
            best[part] = max(best.get(part, 0.0), told)
    chosen = sorted((p for p in best if best[p] > 10), key=lambda p: (-best[p], p))[:most]
    return {part: i for i, part in enumerate(chosen)}


def train(documents: Sequence[str], marked: np.ndarray, categories: Sequence[str], most: int = 600, folds: int = 4) -> ToxicityModel:
    """Train the chain; `marked` has a column of 0 and 1 for each category, and NaN where a text
    has no label for it. Each model trains on the texts that have its label. A category
    without any label is never found."""
    marked = np.asarray(marked, float)
    if not len(documents):
        never = (Classifier(np.zeros((0, 2)), np.zeros((c, 2)), np.array([0.0, -20.0])) for c in range(len(categories)))
        return ToxicityModel(tuple(categories), {}, tuple(never))
    numbers = choose_features(documents, marked, most)
    words = Words(numbers)
    lists = [words.of(t) for t in documents]
    fold = np.arange(len(documents)) % folds
    models, known = [], np.zeros((len(documents), 0))

    def fitted(which: np.ndarray, columns: np.ndarray, labels: np.ndarray) -> Classifier:
        which = which[~np.isnan(labels[which])]
        if not len(which):
            return Classifier(np.zeros((len(numbers), 2)), np.zeros((columns.shape[1], 2)), np.array([0.0, -20.0]))
        return fit(Features.of([lists[i] for i in which]), columns[which], labels[which].astype(int), len(numbers), 2)

    for c in range(len(categories)):
        columns, truth = _log_odds(known), marked[:, c]
        models.append(fitted(np.arange(len(documents)), columns, truth))
        if c + 1 < len(categories):
            unseen = np.zeros((len(documents), 1))
            for f in range(folds):
                own, rest = np.flatnonzero(fold == f), np.flatnonzero(fold != f)
                part = fitted(rest, columns, truth)
                unseen[own] = softmax(part.scores(Features.of([lists[i] for i in own]), columns[own]))[:, 1:]
            known = np.hstack([known, unseen])
    return ToxicityModel(tuple(categories), numbers, tuple(models))


def learn(docs: DataFrame, labels: DataFrame, categories: Sequence[str], most: int = 6000, characters: int = 8000) -> ToxicityModel:
    """Train on labelled documents: `labels` has doc_id and a 0/1 column for each category,
    in the order of the chain, the overall verdict last; only that one can't be null. Uses at most `most` documents, half
    with and half without the last category where there are enough, and up to
    `characters` of each text."""
    complete = labels.select("doc_id", *[F.col(c).cast("int") for c in categories]).dropna(subset=["doc_id", categories[-1]])
    drawn = draw(complete, "doc_id", most // 2, by=categories[-1])
    rows = texts_of(docs, drawn, characters).orderBy(F.xxhash64("doc_id"), "doc_id", "text").collect()
    return train([r.text for r in rows], np.array([[r[c] for c in categories] for r in rows], float), categories)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and the probability of each category for every document's whole text.
    Null and empty texts are judged as texts without any telling word."""

    def start():
        words = Words(model.numbers)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = model.probabilities(Features.of([words.of(t) for t in texts(batch.column("text"))]))
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.T.copy())], ["doc_id", *model.categories])

        return step

    schema = "doc_id bigint" + "".join(f", `{c}` double" for c in model.categories)
    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), schema, start)
