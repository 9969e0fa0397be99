"""Language identification by compression.

A text compresses best with a dictionary in its own language. Each language gets a
raw-content zstandard dictionary made of texts and frequent words. A text is
compressed with every dictionary, and the smallest result names the language. If the
runner-up is about as small, or smaller in one half of the text, the text is in several
languages or in none that was learned, and it is rejected.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
import pyarrow as pa
import regex
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.batches import map_batches, texts
from tillflow.llm.sampling import draw, texts_of

UNDETERMINED = "und"
# Blocks are small, so that a long text is compressed with the dictionary throughout
# and not with its own beginning.
BLOCK = 2048
# Held-out texts in one language nearly all have a wider margin than this; most texts in mixed
# languages, and nearly all in a language that wasn't learned, have a narrower one.
MARGIN = 0.08
# Bytes that are left to chance in a comparison of sizes. They decide for a text of a few words and
# mean nothing for a long one.
CHANCE = 4

_ASCII_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123))
_FOLD = bytes(b + 32 if 65 <= b < 91 else 32 if b <= 32 else b for b in range(256))
_OTHER = bytes(b for b in range(33, 128) if b not in _ASCII_LETTERS)
_LETTER = regex.compile(r"\p{L}")


def letters(text: str) -> bytes:
    """The text as UTF-8 without ASCII digits and punctuation, A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(_FOLD, _OTHER)


def compressed_sizes(content: bytes, compressors: list[zstd.ZstdCompressor]) -> list[int]:
    """The content's size as each compressor leaves it."""
    blocks = [content[i : i + BLOCK] for i in range(0, len(content), BLOCK)]
    return [sum(len(c.compress(b)) for b in blocks) for c in compressors]


@dataclass(frozen=True)
class LanguageModel:
    """Dictionaries by language, the most frequent language of the sample first."""

    dictionaries: dict[str, bytes]
    min_margin: float = MARGIN

    @cached_property
    def _compressors(self) -> list[zstd.ZstdCompressor]:
        made = []
        for content in self.dictionaries.values():
            bare = {"write_content_size": 0, "write_checksum": 0, "write_dict_id": 0}
            params = zstd.ZstdCompressionParameters.from_level(6, source_size=BLOCK, dict_size=len(content), **bare)
            shared = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(compression_params=params)
            made.append(zstd.ZstdCompressor(dict_data=shared, compression_params=params))
        return made

    def predict(self, text: str | None) -> tuple[str, float, float, bool]:
        """(language, score, margin, accepted) of a text.

        The margin is how much larger the runner-up is, as a share of it. The score
        is the language's share of weights that halve with each 1% of extra size.
        Equal sizes go to the more frequent language. A text is rejected if its margin is too
        narrow, or if another language is better in one of its halves, by more than CHANCE
        bytes either way. Null or no letter: `und`, rejected.
        """
        if not self.dictionaries or text is None or not _LETTER.search(text):
            return UNDETERMINED, 0.0, 0.0, False
        content = letters(text)
        sizes = compressed_sizes(content, self._compressors)
        best = min(sizes)
        at = sizes.index(best)
        others = sorted(sizes)[1:]
        runner_up = others[0] if others else math.inf
        margin = (runner_up - best) / runner_up if others else 1.0
        score = 1 / (1 + sum(math.exp2(-100 * (s - best) / best) for s in others))
        accepted = not others or runner_up - best + CHANCE >= self.min_margin * runner_up
        if accepted:
            middle = len(content) // 2
            halves = [compressed_sizes(half, self._compressors) for half in (content[:middle], content[middle:])]
            accepted = all(half[at] <= min(half) + CHANCE for half in halves)
        return list(self.dictionaries)[at], score, margin, accepted


def learn(docs: DataFrame, per_language: int = 400, characters: int = 4000, size: int = 131_072, min_margin: float = MARGIN) -> LanguageModel:
    """Make dictionaries from the `lang` of documents.

    Uses up to `characters` of each of at most `per_language` documents a language.
    Half of a dictionary is text; the rest are words in order of how many documents
    have them, the most frequent last, where references to them are cheapest.
    """
    drawn = draw(docs.where(F.col("lang").isNotNull()).select("doc_id", "lang"), "doc_id", per_language, by="lang")
    by_language: dict[str, list[bytes]] = defaultdict(list)
    for row in texts_of(docs, drawn, characters).orderBy("doc_id", "text").collect():
        by_language[row.lang].append(letters(row.text))
    made = {}
    for lang, own in sorted(by_language.items(), key=lambda kv: (-sum(map(len, kv[1])), kv[0])):
        counts = Counter(word for text in own for word in set(text.split()))
        share = max(1, size // 2 // len(own))
        sample = b" ".join(text[: max(share, 500)] for text in own)[: size // 2]
        words = b" ".join(sorted(counts, key=lambda w: (counts[w], w)))
        if content := sample + b" " + words[-(size // 2) :] + b" ":
            made[lang] = content
    return LanguageModel(made, min_margin)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, margin, accepted) of every document's whole text."""

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [model.predict(text) for text in texts(batch.column("text"))]
            lang, score, margin, accepted = (list(c) for c in zip(*found, strict=True))
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang), pa.array(score, pa.float64()), pa.array(margin, pa.float64()), pa.array(accepted)],
                ["doc_id", "lang_pred", "score", "margin", "accepted"],
            )

        return step

    schema = "doc_id bigint, lang_pred string, score double, margin double, accepted boolean"
    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), schema, start)


def accepted(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language is certain, with all their columns.

    Texts are judged where they lie: rows need no id and aren't shuffled."""

    def judge(column: pd.Series) -> pd.Series:
        return pd.Series([model.predict(text)[3] for text in texts(pa.Array.from_pandas(column, type=pa.binary()))], dtype=bool)

    return docs.where(F.pandas_udf(judge, "boolean")(F.col("text").cast("binary")))
