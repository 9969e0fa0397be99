"""Fill-in-middle training texts: each document is cut into prefix, middle and suffix, and
the middle is moved to the end, so that a model learns to fill gaps.

Texts are arranged by a secondary sort. Each is cut into pieces of bounded size, keyed by
document and place in the output. Spark brings the pieces of a document together in that
order, so that a task streams them, whatever the length of a text. Sorting the pieces again
by their place in the document restores the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.batches import texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Code points of a piece, and bytes of a batch that a task hands on.
PIECE = 1 << 16
BATCH = 1 << 22

ABOUT = "about struct<doc_id: bigint, n: bigint, form: string, prefix_chars: bigint, middle_chars: bigint>"


def planned(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """(doc_id, text, about): where each text is cut, and its form.

    Both cuts are drawn evenly from all places, by a hash of the seed and the doc_id. `plain`
    percent of the texts stay as they are; so do empty texts and those that hold a marker. Of
    the others, `suffix_first` percent begin with the suffix (`spm`), the rest with the prefix
    (`psm`). A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def drawn(i: int) -> Column:
        return F.conv(F.substring("_digest", 1 + 8 * i, 8), 16, 10).cast("bigint")

    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = F.when((F.col("n") == 0) | marked | (drawn(2) % 100 >= 100 - plain), "plain").when(drawn(3) % 100 < suffix_first, "spm").otherwise("psm")
    first, second = drawn(0) % (F.col("n") + 1), drawn(1) % (F.col("n") + 1)
    cut = F.col("form") != "plain"
    drawn_rows = docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), digest.alias("_digest")).withColumn("n", F.char_length("text").cast("bigint"))
    about = F.struct(
        "doc_id",
        "n",
        "form",
        F.when(cut, F.least(first, second)).alias("prefix_chars"),
        F.when(cut, F.abs(first - second)).alias("middle_chars"),
    )
    return drawn_rows.withColumn("form", form).select("doc_id", "text", about.alias("about"))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about BATCH bytes; the last column is the one of any length."""
    held: list[tuple] = []
    size = 0

    def batch() -> pa.RecordBatch:
        columns = zip(zip(*held, strict=True), schema.types, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns], schema=schema)

    for row in rows:
        held.append(row)
        size += 200 + len(row[-1] or b"")
        if size >= BATCH:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


_ABOUT = pa.struct([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])
_PIECES = pa.schema([("row", pa.int64()), ("spread", pa.int64()), ("place", pa.int32()), ("about", _ABOUT), ("piece", pa.binary())])
_PLACED = pa.schema([("row", pa.int64()), ("part", pa.int32()), ("place", pa.int32()), ("about", _ABOUT), ("output_sha256", pa.string()), ("piece", pa.binary())])


def pieces(docs: DataFrame, **options: int) -> DataFrame:
    """The pieces of each output in a row: all of a document in one partition, in order.

    Columns: row (a number of the document's row, so that rows that share a doc_id stay
    apart), place (from 0), about (of `planned`, with the first piece only) and piece (UTF-8).
    Markers are pieces of their own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def arranged() -> Iterator[tuple]:
            for batch in batches:
                abouts = batch.column("about").to_pylist()
                rows = zip(batch.column("row").to_pylist(), batch.column("spread").to_pylist(), abouts, texts(batch.column("text")), strict=True)
                for row, spread, about, text in rows:
                    a = about["prefix_chars"] or 0
                    b = a + (about["middle_chars"] or 0)
                    prefix, middle, suffix = ((PREFIX, 0, a), (MIDDLE, a, b), (SUFFIX, b, len(text)))
                    parts = {"plain": [("", 0, len(text))], "psm": [prefix, suffix, middle], "spm": [suffix, prefix, middle]}[about["form"]]
                    place = 0
                    for marker, start, end in parts:
                        own = [marker] if marker else []
                        for piece in (*own, *(text[at : min(at + PIECE, end)] for at in range(start, end, PIECE))):
                            yield row, spread, place, None if place else about, piece.encode()
                            place += 1
                    if not place:
                        yield row, spread, 0, about, b""

        return _batches(arranged(), _PIECES)

    rows = planned(docs, **options).select(F.monotonically_increasing_id().alias("row"), F.xxhash64("doc_id", "text").alias("spread"), "about", "text")
    made = rows.mapInArrow(cut, f"row bigint, spread bigint, place int, {ABOUT}, piece binary")
    return made.repartition("spread").drop("spread").sortWithinPartitions("row", "place")


def transform(docs: DataFrame, **options: int) -> DataFrame:
    """(doc_id, form, text): the training text of every document. `options` are those of `planned`."""
    schema = pa.schema([("doc_id", pa.int64()), ("form", pa.string()), ("text", pa.binary())])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def outputs() -> Iterator[tuple]:
            for _, own in groupby(_rows(batches), itemgetter(0)):
                _, _, about, piece = next(own)
                yield about["doc_id"], about["form"], piece + b"".join(p for *_, p in own)

        return _batches(outputs(), schema)

    return pieces(docs, **options).mapInArrow(joined, "doc_id bigint, form string, text binary").withColumn("text", F.col("text").cast("string"))


def restore(transformed: DataFrame) -> DataFrame:
    """(doc_id, text): the documents that `transform` was given, null texts as empty ones."""
    part = F.split("text", f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    text = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(part[1], part[3], part[2])).otherwise(F.concat(part[2], part[3], part[1]))
    return transformed.select("doc_id", text.alias("text"))


def digests(docs: DataFrame, **options: int) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256) of every row.

    n is the number of code points. The digests are those of the training text and of the
    text restored from it: the output is read piece by piece, each piece is given its part by
    the marker before it, and a second sort of the same partition puts the parts back in order.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def placed() -> Iterator[tuple]:
            markers = {PREFIX.encode(): 0, MIDDLE.encode(): 1, SUFFIX.encode(): 2}
            for row, own in groupby(_rows(batches), itemgetter(0)):
                digest, part, about = hashlib.sha256(), 0, None
                for _, place, told, piece in own:
                    about = about or told
                    digest.update(piece)
                    if about["form"] != "plain" and piece in markers:
                        part = markers[piece]
                    else:
                        yield row, part, place, None, None, piece
                yield row, 3, 0, about, digest.hexdigest(), None

        return _batches(placed(), _PLACED)

    result = pa.schema([*list(_ABOUT), ("output_sha256", pa.string()), ("restored_sha256", pa.string())])

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def restored() -> Iterator[tuple]:
            for _, own in groupby(_rows(batches), itemgetter(0)):
                digest = hashlib.sha256()
                for *_, about, output, piece in own:
                    if about is None:
                        digest.update(piece)
                    else:
                        yield *about.values(), output, digest.hexdigest()

        return _batches(restored(), result)

    parts = pieces(docs, **options).mapInArrow(read, f"row bigint, part int, place int, {ABOUT}, output_sha256 string, piece binary")
    fields = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output_sha256 string, restored_sha256 string"
    return parts.sortWithinPartitions("row", "part", "place").mapInArrow(again, fields)
