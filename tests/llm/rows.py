"""Small tables that the tests of the corpus operators share. All texts are made up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, rep string, cell string"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de rt ve".split(),
    "de": "sch ung ich ein der auf ver zu keit heit ge be lich ü ö ä tz pf ach st".split(),
}


def prose(lang: str, seed: int, words: int) -> str:
    """Invented words of a language's syllables, in sentences and lines."""
    rng = np.random.default_rng(seed)
    parts = SYLLABLES[lang]
    made = ["".join(rng.choice(parts, rng.integers(1, 4))) for _ in range(words)]
    return " ".join(w + ("." if i % 9 == 8 else "") + ("\n" if i % 40 == 39 else "") for i, w in enumerate(made)).replace("\n ", "\n")


def odd_texts() -> list[tuple]:
    """Null, empty, blank and very long texts, texts without letters, copies and repeated rows."""
    page = prose("en", 1, 120)
    texts = [None, "", " \n\t ", "a", "12 34 !!", "…", page, page, page + " more", prose("en", 2, 60_000), "é́ ß ｆ\x00 \x85", "x" * 50_000]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(6, page), (None, page), (None, None), (50, prose("de", 3, 90))]
    return [(i, t, None if i in (1, None) else "en", None, None, "s", None, "c") for i, t in rows]


def odd_docs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(odd_texts(), DOCS).repartition(3)


def no_docs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], DOCS)
