"""Licence notices in texts, on one line or wrapped over several.

A logistic regression over words and word pairs assigns each passage to a licence
family, to licences of no known family, or to ordinary text. Its probabilities are
calibrated on notices that it wasn't trained on. A family is reported only where the
passage also contains most of one of the family's templates; other notices are unknown.

Passages are single lines, stretches of several lines that hold most of a template, and
neighbouring lines of one sentence.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.batches import texts
from tillflow.llm.linear import Classifier, Features, fit, softmax
from tillflow.llm.sampling import draw, texts_of

NONE, UNKNOWN = "none", "unknown"

# Usual notices of each family, as their publishers word them.
TEMPLATES = {
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "Licensed under the GNU Affero General Public License, version 3",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Licensed under the BSD 3-Clause License",
        "Licensed under the BSD 2-Clause License",
    ],
    "CC-BY": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND": ["Licensed under CC BY-ND 4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0": ["Released under CC0 1.0", "has waived all copyright and related or neighboring rights to this work"],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Licensed under the GNU General Public License, version 3",
        "Licensed under the GNU General Public License, version 2",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "Licensed under the GNU Lesser General Public License, version 3",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License 2.0",
    ],
    UNKNOWN: [
        "Licensed under the terms of the license agreement that accompanies this product",
        "All rights reserved. No part of this work may be copied or distributed without written permission of the copyright holder",
        "Released under a proprietary license",
        "Licensed under the Common Source License, version 1.0",
    ],
}
_LEADS = ("", "This work is ", "This project is ", "This file is ", "The software is ", "The code in this page is ", "Copyright 2024 the authors. ")
_WORD = regex.compile(r"[\p{L}\p{N}]+")


def words_of(paragraph: str) -> list[str]:
    return _WORD.findall(paragraph.lower())


def terms(words: Sequence[str]) -> set[str]:
    """Words and pairs of neighbouring words."""
    return {*words, *map(" ".join, zip(words, words[1:], strict=False))}


def _pairs(words: Sequence[str]) -> set[tuple[str, str]]:
    return set(zip(words, words[1:], strict=False))


def _runs_on(line: str) -> bool:
    """Whether the line ends within a sentence."""
    return bool(_WORD.search(line)) and not line.rstrip(" \t\r\"'”’»)]*/#").endswith((".", "!", "?", ":"))


@dataclass(frozen=True)
class Notice:
    """A notice on the lines `first` to `last` of a text."""

    first: int
    last: int
    family: str
    probability: float
    overlap: float


def _fullest(pairs: Sequence[tuple[str, str]], at: Sequence[int], least: float, reach: int) -> list[tuple[int, int]]:
    """First and last word of the stretches, up to `reach` words long, that hold at least
    `least` different pairs of those at `at`. Of stretches that overlap, the fullest stays,
    then the shortest."""
    found: list[tuple[int, int, int, int]] = []
    for n, start in enumerate(at):
        seen, end = set(), start
        for i in at[n : n + reach]:
            if i - start >= reach:
                break
            if pairs[i] not in seen:
                seen.add(pairs[i])
                end = i
        if len(seen) < least:
            continue
        new = (len(seen), start - end, start, end + 1)
        if not found or start > found[-1][3]:
            found.append(new)
        elif new[:2] > found[-1][:2]:
            found[-1] = new
    return [(start, end) for _, _, start, end in found]


def _settle(lines: Sequence[str], alone: dict[int, Notice], wrapped: Sequence[Notice], twos: Sequence[Notice]) -> list[Notice]:
    """The notices of a text, each once: `alone` on a line, `wrapped` around a template, and
    `twos` that only two lines together make."""
    families: dict[int, set[str]] = {}
    for notice in wrapped:
        for n in range(notice.first, notice.last + 1):
            families.setdefault(n, set()).add(notice.family)
    found = [*wrapped, *(a for n, a in alone.items() if n not in families or a.family not in families[n] | {UNKNOWN})]
    taken = alone.keys() | families.keys()
    for two in twos:
        if taken.isdisjoint((two.first, two.last)):
            found.append(two)
            taken |= {two.first, two.last}
    if len(found) < 2:
        return found
    # Lines of no known family that go on with the sentence of a wrapped or unknown notice are part of it.
    sentence = list(accumulate((not _runs_on(line) for line in lines), initial=0))
    settled: list[Notice] = []
    for notice in sorted(found, key=lambda f: (f.first, f.last)):
        before = settled[-1] if settled else None
        if (
            before
            and notice.family == UNKNOWN
            and (before.family == UNKNOWN or before.first < before.last)
            and sentence[before.last] == sentence[notice.first]
        ):
            settled[-1] = replace(before, last=max(before.last, notice.last))
        else:
            settled.append(notice)
    return settled


@dataclass(frozen=True)
class LicenceModel:
    families: tuple[str, ...]  # ordinary text first
    numbers: dict[str, int]
    classifier: Classifier
    temperature: float
    least_overlap: float = 0.8

    @cached_property
    def _templates(self) -> dict[str, list[set[tuple[str, str]]]]:
        return {family: [_pairs(words_of(t)) for t in notices] for family, notices in TEMPLATES.items()}

    @cached_property
    def _template_pairs(self) -> frozenset[tuple[str, str]]:
        return frozenset(pair for notices in self._templates.values() for t in notices for pair in t)

    @cached_property
    def _telling(self) -> frozenset[str]:
        """Words that occur in notices, of which every notice has at least one."""
        return frozenset(term for term in self.numbers if " " not in term)

    def overlap(self, family: str, words: Sequence[str]) -> float:
        """The share of a template's word pairs that the passage has, for the best template."""
        own = _pairs(words)
        return max(len(t & own) / len(t) for t in self._templates[family])

    def classify(self, passages: Sequence[Sequence[str]]) -> list[tuple[int, str, float, float]]:
        """(index, family, probability, overlap) of the passages, given as words, that are notices.

        The probability is that of being a notice of the family; for `unknown`, of any notice."""
        numbers, rows, of = self.numbers, [], []
        for i, words in enumerate(passages):
            if not self._telling.isdisjoint(words):
                rows.append({numbers[t]: 1.0 for t in terms(words) if t in numbers})
                of.append(i)
        if not rows:
            return []
        p = softmax(self.classifier.scores(Features.of(rows), np.zeros((len(rows), 0))) / self.temperature)
        found = []
        for r in np.flatnonzero(p[:, 0] < 0.5):
            words = passages[of[r]]
            # The likeliest family that a template confirms; families with like wording can be close.
            likely = [int(f) for f in np.argsort(-p[r]) if p[r, f] >= 0.1 and self.families[f] not in (NONE, UNKNOWN)]
            overlaps = [self.overlap(self.families[f], words) for f in likely]
            sure = [(f, o) for f, o in zip(likely, overlaps, strict=True) if o >= self.least_overlap]
            if sure:
                found.append((of[r], self.families[sure[0][0]], float(p[r, sure[0][0]]), sure[0][1]))
            else:
                found.append((of[r], UNKNOWN, float(1 - p[r, 0]), max(overlaps, default=0.0)))
        return found

    def stretches(self, words: Sequence[str]) -> list[tuple[int, int]]:
        """First and last word of each stretch that holds most of a template. Where those of
        several templates overlap, they count as one."""
        pairs = list(zip(words, words[1:], strict=False))
        hits = [i for i, pair in enumerate(pairs) if pair in self._template_pairs]
        present = {pairs[i] for i in hits}
        found = []
        for template in (t for notices in self._templates.values() for t in notices):
            least = self.least_overlap * len(template)
            if len(template & present) >= least:
                found += _fullest(pairs, [i for i in hits if pairs[i] in template], least, len(template) * 3 // 2)
        merged: list[tuple[int, int]] = []
        for start, end in sorted(found):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        return merged

    def notices(self, documents: Sequence[Sequence[str]]) -> list[list[Notice]]:
        """The notices of each text, given as lines."""
        places, passages = [], []  # (text, kind of passage, first line, last line)
        for d, lines in enumerate(documents):
            words = [words_of(line) for line in lines]
            places += [(d, 0, n, n) for n in range(len(lines))]
            passages += words
            for filled, numbered in groupby(enumerate(words), lambda line: bool(line[1])):
                block = [n for n, _ in numbered]
                if not filled or len(block) == 1:
                    continue
                joined = [w for n in block for w in words[n]]
                ends = list(accumulate(len(words[n]) for n in block))
                for start, end in self.stretches(joined):
                    first, last = (block[bisect_right(ends, w)] for w in (start, end))
                    if first < last:
                        places.append((d, 1, first, last))
                        passages.append(joined[start : end + 1])
                for n in block[:-1]:
                    if _runs_on(lines[n]):
                        places.append((d, 2, n, n + 1))
                        passages.append(words[n] + words[n + 1])
        found: list[tuple[list[Notice], ...]] = [([], [], []) for _ in documents]
        for i, *judged in self.classify(passages):
            d, kind, first, last = places[i]
            found[d][kind].append(Notice(first, last, *judged))
        return [_settle(lines, {a.first: a for a in alone}, wrapped, twos) for lines, (alone, wrapped, twos) in zip(documents, found, strict=True)]


def _notices(rng: np.random.Generator, versions: int, ordinary: Sequence[str]) -> list[tuple[str, str]]:
    """Variants of each template: with other beginnings, a word left out or ordinary text around."""
    made = []
    for family, notices in TEMPLATES.items():
        for text in notices:
            for v in range(versions):
                words = text.split()
                if v % 3 == 1 and len(words) > 6:
                    del words[int(rng.integers(len(words)))]
                notice = _LEADS[int(rng.integers(len(_LEADS)))] + " ".join(words)
                if v % 3 == 2 and ordinary:
                    notice += ". " + " ".join(ordinary[int(rng.integers(len(ordinary)))].split()[:20])
                made.append((family, notice))
    return made


def train(ordinary: Sequence[str], versions: int = 24, seed: int = 3) -> LicenceModel:
    """Train on variants of the templates against ordinary paragraphs; every fifth row is
    left out of training and sets the temperature of the probabilities."""
    rng = np.random.default_rng(seed)
    # Ordinary text may have notices in it: what contains most of a template isn't ordinary.
    known = [_pairs(words_of(t)) for notices in TEMPLATES.values() for t in notices]
    ordinary = [p for p in ordinary if p.strip() and all(len(t & _pairs(words_of(p))) < 0.5 * len(t) for t in known)]
    notices = _notices(rng, versions, ordinary)
    families = (NONE, *TEMPLATES)
    labels = np.array([families.index(f) for f, _ in notices] + [0] * len(ordinary))
    found = [terms(words_of(t)) for t in [n for _, n in notices] + list(ordinary)]
    templates = {t for notices in TEMPLATES.values() for text in notices for t in terms(words_of(text))}
    numbers = {t: i for i, t in enumerate(sorted(templates & set(Counter(t for own in found for t in own))))}
    rows = [{numbers[t]: 1.0 for t in own if t in numbers} for own in found]
    held = np.arange(len(rows)) % 5 == 4

    def pick(which: np.ndarray) -> tuple[Features, np.ndarray]:
        return (Features.of([rows[i] for i in np.flatnonzero(which)]), np.zeros((which.sum(), 0)))

    model = fit(*pick(~held), labels[~held], len(numbers), len(families))
    scores, truth = model.scores(*pick(held)), labels[held]
    losses = {t: -np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in (0.5, 0.7, 1.0, 1.4, 2.0, 2.8, 4.0)}
    return LicenceModel(families, numbers, model, min(losses, key=losses.get))


def learn(docs: DataFrame, most: int = 400, characters: int = 4000) -> LicenceModel:
    """Train with the paragraphs of at most `most` documents as ordinary text."""
    rows = texts_of(docs, draw(docs.select("doc_id"), "doc_id", most), characters).orderBy("doc_id", "text").collect()
    return train([p for r in rows for p in r.text.split("\n")])


def scan(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """The licence notices of every document's whole text, one row each: doc_id, paragraph
    (from 0), start (in characters), family, probability, overlap and the notice itself.

    A notice is one or more whole lines; `paragraph` is the number of its first line. Null and
    empty texts have no notices, and repeated rows are scanned each on their own."""
    names = ["doc_id", "paragraph", "start", "family", "probability", "overlap", "notice"]

    def run(batches):
        for batch in batches:
            ids, documents = batch.column("doc_id").to_pylist(), [(text or "").split("\n") for text in texts(batch.column("text"))]
            found = []
            # A few texts at a time, as their words take much more memory than the texts.
            for at in range(0, len(ids), 64):
                part = documents[at : at + 64]
                for doc_id, lines, notices in zip(ids[at : at + 64], part, model.notices(part), strict=True):
                    starts = list(accumulate((len(line) + 1 for line in lines), initial=0)) if notices else []
                    for n in notices:
                        text = "\n".join(lines[n.first : n.last + 1])
                        found.append((doc_id, n.first, starts[n.first], n.family, n.probability, n.overlap, text))
            if found:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.string()]
                columns = [pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id bigint, paragraph int, start bigint, family string, probability double, overlap double, notice string"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)
