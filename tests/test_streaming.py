"""Streams over a feed split into several files give the batch results,
across micro-batches and restarts from the checkpoint."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tillflow.operators.cleaning import clean_sales
from tillflow.plans import etl
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming import incremental

PARTS = 4


@pytest.fixture(scope="module")
def feed_parts(spark, data_dir, tmp_path_factory):
    """The sf0.001 feed written as PARTS files in ingest_seq order."""
    folder = str(tmp_path_factory.mktemp("feed"))
    feed = Warehouse(spark, f"{data_dir}/sf0.001").table("sales_feed")
    bounds = feed.approxQuantile("ingest_seq", [i / PARTS for i in range(1, PARTS)], 0.0)
    edges = [None, *bounds, None]
    for i in range(PARTS):
        part = feed
        if edges[i] is not None:
            part = part.where(F.col("ingest_seq") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("ingest_seq") <= edges[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/staging{i}")
    return folder, feed


def _stage(spark, folder, i, target):
    spark.read.parquet(f"{folder}/staging{i}").coalesce(1).write.mode("append").parquet(target)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replayed_batch_loads_what_a_crash_skipped(spark, scratch):
    from tests.batches import DIRTY, feed_df
    from tillflow.streaming.ingest import append_new_raw

    wh = Warehouse(spark, f"{scratch}/wh")
    etl.create_tables(wh)
    batch = feed_df(spark, DIRTY)
    # An interrupted attempt appended the raw rows and stopped before loading.
    append_new_raw(wh, etl.ingest_candidates(batch).persist())
    assert wh.table("processed_sales").count() == 0
    report = incremental.etl_batch(wh, batch)
    assert report.records_inserted == 7 and wh.table("processed_sales").count() == 7
    again = incremental.etl_batch(wh, batch)
    assert again.records_inserted == 0 and wh.table("raw_sales").count() == 11
    s = wh.table("daily_summary").collect()
    assert len(s) == 1 and s[0].transaction_count == 7
