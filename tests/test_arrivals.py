"""A feed stored as one file is streamed in several batches, in order of arrival."""

from __future__ import annotations

import pytest

from tests.batches import feed_df, sale
from tillflow import schemas
from tillflow.plans import etl
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming import arrivals, incremental, ingest


def _one_file(spark, rows, path):
    feed_df(spark, rows).coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(schemas.FEED).parquet(path)


def test_batches_follow_arrival_and_a_restart_resumes_at_the_right_row(spark, scratch):
    # Made-up sales with gaps in their arrival numbers, stored newest first; one arrives twice.
    numbers = [*range(1, 41), *range(1000, 1040), 1039]
    feed = _one_file(spark, [sale(n, f"A{n}") for n in reversed(numbers)], f"{scratch}/feed")
    seen: list[list[int]] = []

    def process(batch):
        if len(seen) == 2:
            seen.append([])
            raise RuntimeError("stopped in the third batch")
        seen.append(sorted(r.ingest_seq for r in batch.select("ingest_seq").collect()))

    with pytest.raises(Exception, match="stopped in the third batch"):
        arrivals.process_arrivals(spark, feed, process, f"{scratch}/ckpt", rows_per_batch=20)
    arrivals.process_arrivals(spark, feed, process, f"{scratch}/ckpt", rows_per_batch=20)
    batches = [b for b in seen if b]
    assert [n for b in batches for n in b] == numbers
    assert len(batches) >= 4 and max(map(len, batches)) <= 30

    feed = _one_file(spark, [sale(2000, "B1"), sale(2001, "B2")], f"{scratch}/feed")
    arrivals.process_arrivals(spark, feed, process, f"{scratch}/ckpt", rows_per_batch=20)
    assert seen[-1] == [2000, 2001] and len([b for b in seen if b]) == len(batches) + 1
    arrivals.process_arrivals(spark, feed, process, f"{scratch}/ckpt", rows_per_batch=20)
    assert len([b for b in seen if b]) == len(batches) + 1


def test_an_empty_feed_has_no_batches(spark, scratch):
    arrivals.process_arrivals(spark, feed_df(spark, []), lambda batch: pytest.fail("no batch expected"), f"{scratch}/ckpt")


def test_a_range_is_pushed_down_to_the_file(spark, data_dir, scratch):
    plans = []
    feed = Warehouse(spark, f"{data_dir}/sf0.001").table("sales_feed")
    arrivals.process_arrivals(spark, feed, lambda b: plans.append(b._jdf.queryExecution().toString()), f"{scratch}/ckpt", 1000)
    assert len(plans) >= 2 and all("GreaterThan(ingest_seq" in p and "LessThanOrEqual(ingest_seq" in p for p in plans)


class Watched(Warehouse):
    """Notes each read and write of the raw table."""

    def __init__(self, spark, root):
        super().__init__(spark, root)
        self.seen = []

    def table(self, name, schema=None):
        if name == "raw_sales":
            self.seen.append("read")
        return super().table(name, schema)

    def write(self, name, *args, **options):
        if name == "raw_sales":
            self.seen.append("write")
        return super().write(name, *args, **options)


def test_a_batch_looks_up_its_raw_rows_once(spark, scratch):
    """Made-up sales. The first arrival of an id counts, also if it had no valid price and wasn't loaded."""
    wh = Watched(spark, scratch)
    etl.create_tables(wh)
    incremental.etl_batch(wh, feed_df(spark, [sale(1, "A", price="n/a"), sale(2, "B"), sale(2, "B"), sale(3, None)]))
    wh.seen.clear()
    second = feed_df(spark, [sale(4, "A"), sale(5, "B", price="20.00"), sale(6, "C"), sale(7, "C", price="30.00")], "2024-06-27")
    report = incremental.etl_batch(wh, second)
    assert wh.seen == ["read", "write"]
    assert (report.records_processed, report.records_inserted) == (4, 1)
    assert incremental.etl_batch(wh, second).records_inserted == 0
    assert sorted((r.transaction_id, r.ingest_seq) for r in wh.table("raw_sales").collect()) == [("A", 1), ("B", 2), ("C", 6)]
    assert sorted((r.transaction_id, str(r.total_amount)) for r in wh.table("processed_sales").collect()) == [("B", "10.00"), ("C", "10.00")]


def test_counts_are_kept_without_reading_back_a_batch(spark, scratch):
    wh = Watched(spark, scratch)
    wh.create_if_absent("raw_sales")
    wh.create_if_absent("ingest_counts")
    ingest.ingest_batch(wh, feed_df(spark, [sale(1, "A"), sale(2, "B"), sale(2, "B"), sale(3, None)]))  # made-up sales
    wh.seen.clear()
    second = feed_df(spark, [sale(4, "A"), sale(5, "C")]).union(feed_df(spark, [sale(6, "D")], "2024-06-20"))
    ingest.ingest_batch(wh, second)
    assert wh.seen[-1] == "write"
    ingest.ingest_batch(wh, second)
    counts = {str(r.sale_date): (r.accepted, r.late, r.last_seq) for r in wh.table("ingest_counts").collect()}
    assert counts == {"2024-06-26": (3, 0, 5), "2024-06-20": (1, 1, 6)}


def test_loading_in_several_batches_equals_one(spark, data_dir, scratch):
    feed = Warehouse(spark, f"{data_dir}/sf0.001").table("sales_feed").where("sale_date like '2025-06-1%'")
    several, one = Warehouse(spark, f"{scratch}/several"), Warehouse(spark, f"{scratch}/one")
    incremental.catch_up(several, feed, f"{scratch}/ckpt", rows_per_batch=max(1, feed.count() // 3))
    etl.create_tables(one)
    incremental.etl_batch(one, feed)
    assert several.table("etl_run_log").count() >= 3
    for name, columns in {"raw_sales": ["ingest_seq"], "processed_sales": ["transaction_id", "total_amount"], "daily_summary": schemas.SUMMARY_COLUMNS}.items():
        a, b = (wh.table(name).select(*columns) for wh in (several, one))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
