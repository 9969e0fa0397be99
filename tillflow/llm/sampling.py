"""Bounded samples of labelled rows, to train models on.

Rows are drawn by a hash of their key, so a sample doesn't depend on the layout
of the table and stays the same from run to run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def draw(labelled: DataFrame, key: str, most: int, by: str | None = None) -> DataFrame:
    """At most `most` rows, or `most` for each value of `by`, with the smallest key hashes.
    Rows with a null key or value are never drawn.

    The values of `by` are few, such as labels or languages. Each one's rows are first cut
    to those with low hashes, about four times as many as needed, so that ranking never
    brings all rows of a frequent value together."""
    rows = labelled.where(F.col(key).isNotNull()).withColumn("_draw", F.xxhash64(key))
    if by is None:
        return rows.orderBy("_draw", key).limit(most).drop("_draw")
    shares = [x for r in rows.where(F.col(by).isNotNull()).groupBy(by).count().collect() for x in (F.lit(r[0]), F.lit(min(1.0, (4 * most + 100) / r[1])))]
    if not shares:
        return rows.limit(0).drop("_draw")
    rows = rows.where(F.col("_draw") / F.lit(2.0**64) + 0.5 <= F.create_map(*shares)[F.col(by)])
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(by).orderBy("_draw", key)))
    return ranked.where(F.col("_rank") <= most).drop("_draw", "_rank")


# Places that a longer text is taken from.
PLACES = 8


def texts_of(docs: DataFrame, drawn: DataFrame, characters: int) -> DataFrame:
    """The drawn rows with the text of their documents. Of a text with more than `characters`,
    as much is taken from places spread evenly over all of it, its beginning and end among them.
    `drawn` has doc_id and is bounded by its draw, so it is broadcast."""
    size = characters // PLACES
    at = F.transform(F.array(*map(F.lit, range(PLACES))), lambda i: F.floor(i * (F.char_length("text") - size) / (PLACES - 1)) + 1)
    spread = F.concat_ws("\n", F.transform(at, lambda start: F.substring("text", start.cast("int"), F.lit(size))))
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")
    return rows.withColumn("text", F.when(F.char_length("text") <= characters, F.col("text")).otherwise(spread))


def remainder(key: str, parts: int) -> Column:
    """crc32 of the key as text, modulo `parts`: splits rows for training and testing."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(parts))
