"""SentencePiece encoding and decoding on the tokenizers library.

Reads a SentencePiece model file and rebuilds it from the library's parts: the
normaliser, the marker for spaces, the scores (unigram models) or merges (BPE models)
and the fall-back to bytes. `SentencePieceIds.verify` compares it with the original.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers

from tillflow.llm.batches import map_batches, texts

PIECE_MODEL = "piece_bpe_32k.model"
MARK = "▁"
# Numbers that a model file uses for its kind of model and of piece.
UNIGRAM, BPE = 1, 2
UNKNOWN, CONTROL, UNUSED, BYTE = 2, 3, 5, 6

# Texts that a task encodes or decodes and hands on at a time.
TEXTS = 100


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def _number(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 127) << shift
        shift += 7
        if byte < 128:
            return value, at


def protobuf_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The fields of a protobuf message in order: number, and an integer or raw bytes."""
    at = 0
    while at < len(data):
        key, at = _number(data, at)
        wire = key & 7
        if wire == 0:
            value, at = _number(data, at)
        else:
            size, at = _number(data, at) if wire == 2 else ({1: 8, 5: 4}[wire], at)
            value, at = data[at : at + size], at + size
        yield key >> 3, value


class SentencePieceIds:
    """Encodes and decodes texts as the model file says.

    BPE models may cut a run of over 16 spaces at other places than the original
    library does; the ids decode to the same text.
    """

    def __init__(self, model: bytes):
        self.pieces: list[tuple[str, float, int]] = []
        trainer: dict = {}
        normal: dict = {}
        for number, value in protobuf_fields(model):
            if number == 1:
                own = dict(protobuf_fields(value))
                self.pieces.append((own[1].decode(), struct.unpack("<f", own.get(2, bytes(4)))[0], own.get(3, 1)))
            elif number == 2:
                trainer = dict(protobuf_fields(value))
            elif number == 3:
                normal = dict(protobuf_fields(value))
        self.kind = trainer.get(3, UNIGRAM)
        self.charsmap = normal.get(2, b"")
        self.prefix = bool(normal.get(3, 1))
        self.trim = bool(normal.get(4, 1))
        if self.kind not in (UNIGRAM, BPE) or not normal.get(5, 1):
            raise ValueError("only unigram and BPE models that mark spaces are supported")
        self._tokenizer = Tokenizer(self._rebuilt())
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        self._normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])

    def _rebuilt(self) -> models.Model:
        fallback = any(kind == BYTE for _, _, kind in self.pieces)
        unknown = next(i for i, (_, _, kind) in enumerate(self.pieces) if kind == UNKNOWN)
        if self.kind == UNIGRAM:
            return models.Unigram([(p, s) for p, s, _ in self.pieces], unknown, fallback)
        ids = {piece: i for i, (piece, _, _) in enumerate(self.pieces)}
        whole = {p for p, _, kind in self.pieces if kind not in (UNKNOWN, CONTROL, UNUSED, BYTE)}
        # A pair merges if it makes a piece, the best-scored piece first.
        merges = [
            (-score, ids[piece[:cut]], ids[piece[cut:]], (piece[:cut], piece[cut:]))
            for piece, score, _ in self.pieces
            if piece in whole
            for cut in range(1, len(piece))
            if piece[:cut] in whole and piece[cut:] in whole
        ]
        ranked = [pair for *_, pair in sorted(merges)]
        return models.BPE(ids, ranked, unk_token=self.pieces[unknown][0], fuse_unk=True, byte_fallback=fallback)

    def _marked(self, text: str) -> str:
        if self.trim:
            text = regex.sub(" +", " ", text.strip(" "))
        if self.charsmap:
            text = self._normalizer.normalize_str(text)
        text = text.replace(" ", MARK)
        return MARK + text if text and self.prefix else text

    def packed(self, text: str | None) -> bytes:
        """Ids of a text as 32-bit integers. The library takes the whole text at once: its time grows with
        the length of the text, however many different words there are, and no words are kept."""
        if not text:
            return b""
        coded = self._tokenizer.encode_batch_fast([self._marked(text)], add_special_tokens=False)
        return np.array(coded[0].ids, np.int32).tobytes()

    def encode(self, texts: Sequence[str | None]) -> list[list[int]]:
        """Ids of each text."""
        return [np.frombuffer(self.packed(text), np.int32).tolist() for text in texts]

    @cached_property
    def _bytes(self) -> pa.Array:
        def of(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(piece[3:5], 16)])
            return b"" if kind == CONTROL else " ⁇ ".encode() if kind == UNKNOWN else piece.replace(MARK, " ").encode()

        return pa.array([of(piece, kind) for piece, _, kind in self.pieces], pa.binary())

    def decode(self, ids: Sequence[int] | np.ndarray) -> str:
        """The text of ids, without the space that encoding puts first."""
        if not len(ids):
            return ""
        # The pieces taken lie one after the other in the data of the new array.
        _, ends, data = self._bytes.take(pa.array(ids, pa.int32())).buffers()
        size = np.frombuffer(ends, np.int32)[len(ids)]
        text = data[:size].to_pybytes().decode("utf-8", "replace") if size else ""
        return text[1:] if self.prefix and text.startswith(" ") else text

    def verify(self, path: str, texts: Sequence[str]) -> None:
        """Raise ValueError if the original library gives other ids for any of the texts."""
        import sentencepiece

        original = sentencepiece.SentencePieceProcessor(model_file=path)
        for text, ids in zip(texts, self.encode(texts), strict=True):
            if original.encode(text) != ids:
                raise ValueError(f"other ids than SentencePiece for {text[:80]!r}")


@lru_cache(maxsize=1)
def shared_encoder(model: bytes) -> SentencePieceIds:
    """The encoder of this process, which a worker's later tasks use again."""
    return SentencePieceIds(model)


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids array<int>) of every document's whole text; null and empty texts have no ids."""

    def start():
        pieces = shared_encoder(model)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = [pieces.packed(text) for text in texts(batch.column("text"))]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in rows)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(rows), np.int32))
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(ends, values)], ["doc_id", "ids"])

        return step

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id bigint, ids array<int>", start, TEXTS)


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Adds `text` to rows with doc_id and ids; null ids give an empty text."""

    def start():
        pieces = shared_encoder(model)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [pieces.decode(ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else ()) for ids in batch.column("ids")]
            return pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, "text"])

        return step

    return map_batches(encoded.select("doc_id", "ids"), "doc_id bigint, ids array<int>, text string", start, TEXTS)
