"""Packed token-id matrices by best-fit-decreasing bin packing.

Documents fill rows of a fixed number of tokens. Within a window of documents, pieces
are placed from long to short, each into the row with the least room that still takes
it; a segment tree over the free room finds that row. Documents longer than a row are
cut without loss.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.batches import utf8
from tillflow.llm.word_ids import shared_encoder


class Rooms:
    """Open rows by free room, in a segment tree that marks which rooms occur."""

    def __init__(self, width: int):
        self.leaves = 1 << int(width).bit_length()
        self.some = bytearray(2 * self.leaves)
        self.rows: dict[int, list[int]] = defaultdict(list)

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        node = room + self.leaves
        while node and not self.some[node]:
            self.some[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """The smallest room of at least `need`, and a row that has it, which leaves the tree."""
        node = need + self.leaves
        while not self.some[node]:
            while node & 1:  # right children: the next larger rooms lie beside an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.some[2 * node] else 2 * node + 1
        room = node - self.leaves
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.some[node] = 0
            while node > 1 and not self.some[node ^ 1]:
                node >>= 1
                self.some[node] = 0
        return room, row


def best_fit(lengths: list[int], width: int) -> list[list[int]]:
    """Pieces of each row, for pieces of at most `width` tokens."""
    rooms, rows = Rooms(width), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = rooms.take(lengths[piece])
        if found is None:
            found = width, len(rows)
            rows.append([])
        room, row = found
        rows[row].append(piece)
        if room > lengths[piece]:
            rooms.put(room - lengths[piece], row)
    return rows


_FIELDS = "struct<doc_id: bigint, start: bigint, length: int>"
SCHEMA = f"ids binary, positions binary, cu_seqlens array<int>, segments array<{_FIELDS}>, tokens int"
_SEGMENT = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32())])


def _matrix(pieces: list[tuple[int | None, int, bytes]], width: int, pad: bytes) -> pa.RecordBatch:
    count = np.arange(width, dtype="<u4").tobytes()
    ids, positions, ends, segments, tokens = [], [], [], [], []
    for row in best_fit([len(p[2]) // 4 for p in pieces], width):
        parts = [pieces[i] for i in row]
        sizes = [len(p[2]) // 4 for p in parts]
        used = sum(sizes)
        ids.append(b"".join(p[2] for p in parts) + pad * (width - used))
        positions.append(b"".join(count[: 4 * s] for s in [*sizes, width - used]))
        ends.append([0, *np.cumsum(sizes).tolist()])
        segments.append([{"doc_id": p[0], "start": p[1], "length": s} for p, s in zip(parts, sizes, strict=True)])
        tokens.append(used)
    arrays = [pa.array(ids, pa.binary()), pa.array(positions, pa.binary()), pa.array(ends, pa.list_(pa.int32()))]
    arrays += [pa.array(segments, pa.list_(_SEGMENT)), pa.array(tokens, pa.int32())]
    return pa.RecordBatch.from_arrays(arrays, ["ids", "positions", "cu_seqlens", "segments", "tokens"])


def pack(docs: DataFrame, vocabulary: str, width: int = 2048, end: int = 1, pad: int = 0, window: int = 4_000_000) -> DataFrame:
    """One row per row of the matrices: row_id, ids and positions (`width` little-endian
    unsigned 32-bit integers each), cu_seqlens (where segments end, from 0), segments
    (doc_id, start in the document, length) and tokens (without padding).

    Positions count from 0 in each segment and in the padding. Documents are packed
    within each task, in windows of about `window` tokens, which bounds the memory
    needed. A null or empty text is its end token alone. Documents longer than `width`
    are cut into full rows and a rest, and every id is kept once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared_encoder(vocabulary)
        last, filler = np.array([end], "<u4").tobytes(), np.array([pad], "<u4").tobytes()
        pieces, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")), strict=True):
                whole = words.encode(text) + last
                pieces += [(doc_id, at // 4, whole[at : at + 4 * width]) for at in range(0, len(whole), 4 * width)]
                held += len(whole) // 4
                if held >= window:
                    yield _matrix(pieces, width, filler)
                    pieces, held = [], 0
        if pieces:
            yield _matrix(pieces, width, filler)

    rows = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, SCHEMA)
    return rows.select(F.monotonically_increasing_id().alias("row_id"), "*")
