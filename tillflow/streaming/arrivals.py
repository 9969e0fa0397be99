"""A stored feed as a stream of bounded batches in order of arrival.

A file stream takes whole files, so a feed stored as one large file is one large batch.
Here the stream's offsets are arrival numbers (`ingest_seq`). A batch of the stream is one
row, the range of arrivals that it covers, and the feed's rows of that range are then read
as usual, with the range pushed down to the Parquet row groups. The checkpoint records the
ranges, so a restarted run repeats the range it stopped in and goes on after it.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 20_000_000


class RangeReader(SimpleDataSourceStreamReader):
    """Offers one range at a time: from the last offset to the next of the given ends."""

    def __init__(self, start: int, ends: list[int]):
        self.start = start
        self.ends = ends

    def initialOffset(self) -> dict:
        return {"seq": self.start}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        end = next((e for e in self.ends if e > start["seq"]), None)
        if end is None:
            return iter([]), start
        return iter([(start["seq"], end)]), {"seq": end}

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter([(start["seq"], end["seq"])])


class ArrivalRanges(DataSource):
    """Stream source of arrival ranges. Options: `start`, the number before the first arrival,
    and `ends`, the ascending last numbers of the ranges as a JSON list."""

    @classmethod
    def name(cls) -> str:
        return "arrival_ranges"

    def schema(self) -> str:
        return "after bigint, upto bigint"

    def simpleStreamReader(self, schema: StructType) -> RangeReader:
        return RangeReader(int(self.options["start"]), json.loads(self.options["ends"]))


def range_ends(feed: DataFrame, rows_per_batch: int) -> tuple[int, list[int]]:
    """The number before the first arrival, and the last number of each range of about
    `rows_per_batch` rows. Reads one column; copies of an arrival share its range."""
    if rows_per_batch < 1:
        raise ValueError(f"rows_per_batch must be positive, got {rows_per_batch!r}")
    seq = feed.select("ingest_seq")
    low, high, rows = seq.agg(F.min("ingest_seq"), F.max("ingest_seq"), F.count("ingest_seq")).first()
    if not rows:
        return 0, []
    batches = -(-rows // rows_per_batch)
    cuts = seq.approxQuantile("ingest_seq", [i / batches for i in range(1, batches)], 0.1 / batches) if batches > 1 else []
    return low - 1, sorted({*(int(c) for c in cuts if c < high), high})


def process_arrivals(
    spark: SparkSession, feed: DataFrame, process: Callable[[DataFrame], object], checkpoint: str, rows_per_batch: int = ROWS_PER_BATCH
) -> None:
    """Hand the feed's rows to `process` in batches, in order of arrival, and return when all
    that were there at the start are done.

    A later call with the same checkpoint takes only arrivals with higher numbers. After a
    failure it first repeats the batch that failed, so `process` must be idempotent. An error
    in `process` ends the run and is raised here.
    """
    start, ends = range_ends(feed, rows_per_batch)
    if not ends:
        return
    spark.dataSource.register(ArrivalRanges)
    ranges = spark.readStream.format(ArrivalRanges.name()).option("start", start).option("ends", json.dumps(ends)).load()

    def batch(rows: DataFrame, batch_id: int) -> None:
        span = rows.agg(F.min("after"), F.max("upto")).first()
        if span[1] is not None:
            process(feed.where((F.col("ingest_seq") > span[0]) & (F.col("ingest_seq") <= span[1])))

    query = ranges.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
