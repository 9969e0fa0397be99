"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either are features of the line and of its
neighbours, and how often lines of the two kinds follow each other. The
forward-backward algorithm gives each line's marginal probability of being good; the
mean over lines, weighted by length, is the quality of the document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.batches import map_batches, texts
from tillflow.llm.sampling import draw, texts_of

_DIGITS = b"0123456789"
_UPPER = bytes(range(65, 91))
_STOPS = b".,;:'-()?\""
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in _STOPS)
FEATURES = 9


def line_features(line: bytes, before: bytes | None, seen: bool) -> tuple[float, ...]:
    """What a line looks like: length, word length, shares of symbols, stops, digits,
    capitals and distinct words, and whether it repeats the line before or any earlier one."""
    words = line.split()
    n, size = len(words), len(line)
    if not n:
        return (0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0)
    return (
        math.log1p(n),
        math.log1p(size / n),
        math.sqrt((size - len(line.translate(None, _SYMBOLS))) / size),
        math.sqrt((size - len(line.translate(None, _STOPS))) / size),
        math.sqrt((size - len(line.translate(None, _DIGITS))) / size),
        math.sqrt((size - len(line.translate(None, _UPPER))) / size),
        (len(set(words)) / n) ** (1 / max(1.0, math.log10(n))),
        float(line == before),
        float(seen),
    )


def document_lines(documents: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and lengths of all lines of the texts, and the number of lines of each.
    Null and empty texts have one empty line."""
    features, weights, counts = [], [], []
    for text in documents:
        lines = (text or "").encode("utf-8", "replace").split(b"\n")
        earlier: set[int] = set()
        before = None
        for line in lines:
            mark = hash(line)
            features.append(line_features(line, before, mark in earlier))
            earlier.add(mark)
            before = line
            weights.append(len(line))
        counts.append(len(lines))
    return np.array(features).reshape(-1, FEATURES), np.array(weights, float), np.array(counts, int)


class _Chains:
    """Lines of many documents, arranged so that one step handles the t-th line of all."""

    def __init__(self, counts: np.ndarray):
        self.first = np.cumsum(counts) - counts
        self.order = np.argsort(-counts, kind="stable")
        sizes = -counts[self.order]
        self.active = [int(np.searchsorted(sizes, -t)) for t in range(int(counts.max()))]
        self.counts = counts

    def at(self, t: int) -> np.ndarray:
        return self.first[self.order[: self.active[t]]] + t

    def marginals(self, good: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """For each line's evidence `good` (log odds) and the 2 x 2 log weights of moves:
        marginals of (bad, good), expected counts of moves, and the log of the partition."""
        emit = np.stack([np.zeros_like(good), good], 1)
        forward, backward = np.zeros_like(emit), np.zeros_like(emit)
        steps = [self.at(t) for t in range(len(self.active))]
        forward[steps[0]] = emit[steps[0]]
        for now, last in zip(steps[1:], steps, strict=False):
            was = forward[last[: len(now)]]
            forward[now] = np.logaddexp(was[:, :1] + moves[0], was[:, 1:] + moves[1]) + emit[now]
        for now, last in zip(steps[:0:-1], steps[-2::-1], strict=True):
            came = backward[now] + emit[now]
            backward[last[: len(now)]] = np.logaddexp(came[:, :1] + moves[:, 0], came[:, 1:] + moves[:, 1])
        total = np.logaddexp(*(forward + backward).T)
        pairs = np.zeros((2, 2))
        for now, last in zip(steps[1:], steps, strict=False):
            was = forward[last[: len(now)]]
            came = backward[now] + emit[now]
            pairs += np.exp(was[:, :, None] + moves + came[:, None, :] - total[now][:, None, None]).sum(0)
        return np.exp(forward + backward - total[:, None]), pairs, float(total[self.first].sum())


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def evidence(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _with_neighbours((features - self.mean) / self.scale, counts)

    def scores(self, documents: Sequence[str | None]) -> np.ndarray:
        """Quality from 0 to 1 of each text."""
        features, lengths, counts = document_lines(documents)
        if not len(counts):
            return np.zeros(0)
        good = self.evidence(features, counts) @ self.weights
        marginal = _Chains(counts).marginals(good, self.moves)[0][:, 1]
        first = np.cumsum(counts) - counts
        # An empty line weighs next to nothing, but decides where there is no other.
        lengths = lengths + 1e-6
        means = np.add.reduceat(marginal * lengths, first) / np.add.reduceat(lengths, first)
        return np.clip(means.round(9), 0.0, 1.0)


def _with_neighbours(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each line's features, their squares, those of the lines before and after, and a constant."""
    features = np.clip(features, -5, 5)
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    first = np.cumsum(counts) - counts
    before[first] = 0
    after[first + counts - 1] = 0
    return np.hstack([features, features**2, before, after, np.ones((len(features), 1))])


def fit(documents: Sequence[str | None], good: Sequence[int], steps: int = 300, penalty: float = 1e-3) -> QualityModel:
    """Train on texts whose lines all count as good (1) or all as bad (0), by gradient
    ascent (Adam) on the conditional likelihood. Without any text, all lines are undecided."""
    if not len(documents):
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(4 * FEATURES + 1), np.zeros((2, 2)))
    features, _, counts = document_lines(documents)
    mean, scale = features.mean(0), features.std(0) + 1e-6
    data = _with_neighbours((features - mean) / scale, counts)
    truth = np.repeat(np.asarray(good, float), counts)
    inner = np.ones(len(truth), bool)
    inner[np.cumsum(counts) - counts] = False
    kept = np.zeros((2, 2))  # within a document the label never changes
    kept[0, 0], kept[1, 1] = (inner & (truth == 0)).sum(), (inner & (truth == 1)).sum()
    chains = _Chains(counts)
    values = np.zeros(data.shape[1] + 4)
    slope, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, moves = values[:-4], values[-4:].reshape(2, 2)
        marginal, pairs, _ = chains.marginals(data @ weights, moves)
        gradient = np.r_[data.T @ (truth - marginal[:, 1]), (kept - pairs).ravel()] / len(truth) - penalty * values
        slope = 0.9 * slope + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        values = values + 0.1 * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return QualityModel(mean, scale, values[:-4], values[-4:].reshape(2, 2))


def learn(docs: DataFrame, labels: DataFrame, most: int = 4000, characters: int = 8000) -> QualityModel:
    """Train on `quality` of at most `most` labelled documents, half of each label where
    there are enough, and up to `characters` of each text."""
    drawn = draw(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id", most // 2, by="quality")
    rows = texts_of(docs, drawn, characters).orderBy("doc_id", "text").collect()
    return fit([r.text for r in rows], [r.quality for r in rows])


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every document's whole text; null texts count as empty."""

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            scores = model.scores(texts(batch.column("text")))
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

        return step

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id bigint, score double", start)


def good_enough(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The documents that score at least `least`, with all their columns, judged where they lie."""

    def judge(column: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts(pa.Array.from_pandas(column, type=pa.binary()))))

    return docs.where(F.pandas_udf(judge, "double")(F.col("text").cast("binary")) >= least)
