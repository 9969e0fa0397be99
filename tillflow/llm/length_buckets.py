"""Training sequences that never cross documents, by power-of-two decomposition.

A document of n tokens is cut into pieces as the binary digits of n say: full
sequences first, then one piece for each digit that is set, from large to small. Each
piece is a sequence of its own, and sequences of equal length form a bucket from which
batches are drawn. There is no padding and no attention between documents. (See
Pouransari et al., Dataset Decomposition, 2024.)
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.batches import map_batches, utf8
from tillflow.llm.word_ids import shared_encoder

LONGEST = 2048
END_OF_DOCUMENT = 1


def binary_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """The piece lengths of a document; `longest` is a power of two."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def decompose(docs: DataFrame, vocabulary: str, longest: int = LONGEST, end: int = END_OF_DOCUMENT) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens (with the end token), ids
    (binary: little-endian unsigned 32-bit), sequence_id and offset (always 0).

    Every id of a document, and the end token after it, lies in exactly one piece. A null
    or empty text is its end token alone. Rows with equal or null doc_id are cut each on
    their own. Sequence ids are unique but not gapless.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, got {longest}")

    def start():
        words = shared_encoder(vocabulary)
        last = np.array([end], "<u4").tobytes()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            row, begin, length, total, ids = [], [], [], [], []
            for i, text in enumerate(utf8(batch.column("text"))):
                whole = words.encode(text) + last
                at, tokens = 0, len(whole) // 4
                for size in binary_lengths(tokens, longest):
                    row.append(i)
                    begin.append(at)
                    length.append(size)
                    total.append(tokens)
                    ids.append(whole[4 * at : 4 * (at + size)])
                    at += size
            arrays = [batch.column("doc_id").take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in (begin, length, total))]
            return pa.RecordBatch.from_arrays([*arrays, pa.array(ids, pa.binary())], ["doc_id", "start", "length", "doc_tokens", "ids"])

        return step

    pieces = map_batches(
        docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary", start
    )
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
