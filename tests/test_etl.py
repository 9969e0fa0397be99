"""Load runs: idempotent writes, summary replacement and run logging.

Every test writes into its own new folder.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.batches import AS_OF, DIRTY, feed_df, sale
from tillflow.plans import etl
from tillflow.sources.warehouse import Warehouse

RUN_TS = datetime(2024, 6, 27, 1, 0, tzinfo=timezone.utc)


def _summary(wh, day=AS_OF):
    rows = wh.table("daily_summary").where(F.col("summary_date") == day).collect()
    return rows[0] if rows else None


def test_replay_inserts_nothing(spark, scratch):
    wh = Warehouse(spark, scratch)
    feed = feed_df(spark, DIRTY)
    first, _ = etl.run_daily_etl(wh, feed, AS_OF, run_ts=RUN_TS)
    before = wh.table("processed_sales").collect()
    second, summary = etl.run_daily_etl(wh, feed, AS_OF)
    assert (first.records_inserted, second.records_inserted) == (7, 0)
    assert sorted(wh.table("processed_sales").collect()) == sorted(before)
    assert summary.collect()[0].transaction_count == 7
    assert wh.table("daily_summary").count() == 1
    log = wh.table("etl_run_log").orderBy("run_date").collect()
    assert [r.status for r in log] == ["SUCCESS", "SUCCESS"] and [r.records_inserted for r in log] == [7, 0]


def test_stored_id_on_another_date_is_ignored(spark, scratch):
    wh = Warehouse(spark, scratch)
    etl.run_daily_etl(wh, feed_df(spark, [sale(1, "A1", price="10.00")]), AS_OF)
    report, _ = etl.run_daily_etl(wh, feed_df(spark, [sale(2, "A1", price="99.00")], day="2024-06-27"), date(2024, 6, 27))
    assert report.records_inserted == 0
    stored = wh.table("processed_sales").collect()
    assert len(stored) == 1 and stored[0].unit_price == 10.0 and stored[0].sale_date == AS_OF
    assert _summary(wh, date(2024, 6, 27)).transaction_count == 0


def test_second_batch_updates_one_summary_and_leaves_other_dates(spark, scratch):
    wh = Warehouse(spark, scratch)
    etl.run_daily_etl(wh, feed_df(spark, [sale(1, "B1")], day="2024-06-25"), date(2024, 6, 25))
    etl.run_daily_etl(wh, feed_df(spark, [sale(2, "B2", price="5.00")]), AS_OF)
    etl.run_daily_etl(wh, feed_df(spark, [sale(3, "B3", price="7.00", category="Home")]), AS_OF)
    s = _summary(wh)
    assert (s.total_sales, s.transaction_count, s.top_category) == (Decimal("12.00"), 2, "Home")
    assert _summary(wh, date(2024, 6, 25)).total_sales == Decimal("10.00")
    assert wh.table("daily_summary").count() == 2


def test_all_rejected_day_gets_an_empty_summary(spark, scratch):
    wh = Warehouse(spark, scratch)
    report, summary = etl.run_daily_etl(wh, feed_df(spark, DIRTY[4:8]), AS_OF)
    s = summary.collect()[0]
    assert report.status == "SUCCESS" and report.records_inserted == 0
    assert (s.total_sales, s.total_quantity, s.average_transaction_value, s.transaction_count) == (None, None, None, 0)
    assert (s.top_category, s.top_region) == ("Unknown", "Unknown")


def test_empty_extract_writes_no_summary(spark, scratch):
    wh = Warehouse(spark, scratch)
    report, summary = etl.run_daily_etl(wh, feed_df(spark, DIRTY), date(2024, 7, 1))
    assert report.status == "COMPLETED" and summary.count() == 0
    assert wh.table("daily_summary").count() == 0
    assert [r.status for r in wh.table("etl_run_log").collect()] == ["COMPLETED"]


def test_row_cap_keeps_newest_arrivals(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = [sale(i, f"C{i:04d}") for i in range(1, 1002)]
    report, summary = etl.run_daily_etl(wh, feed_df(spark, rows), AS_OF, max_rows=1000)
    assert report.records_processed == 1000
    ids = {r.transaction_id for r in wh.table("processed_sales").collect()}
    assert "C0001" not in ids and len(ids) == 1000


def test_failure_is_logged_and_reraised(spark, scratch):
    wh = Warehouse(spark, scratch)

    def boom():
        raise RuntimeError("disk full")

    with pytest.raises(RuntimeError):
        etl.run_daily_etl(wh, feed_df(spark, DIRTY), AS_OF, after_load=boom)
    log = wh.table("etl_run_log").collect()
    assert len(log) == 1 and log[0].status == "FAILED" and "disk full" in log[0].error_message


def test_recovery_after_stop_between_load_and_summary(spark, scratch):
    clean = Warehouse(spark, f"{scratch}/clean")
    _, expected = etl.run_daily_etl(clean, feed_df(spark, DIRTY), AS_OF)
    wh = Warehouse(spark, f"{scratch}/drill")
    reports, summary = etl.recover_interrupted_run(wh, feed_df(spark, DIRTY), AS_OF)
    assert [r.status for r in reports] == ["FAILED", "SUCCESS"]
    assert reports[0].records_inserted == 7 and reports[1].records_inserted == 0
    assert summary.collect() == expected.collect()
    ids = [r.transaction_id for r in wh.table("processed_sales").collect()]
    assert len(ids) == len(set(ids)) == 7


def test_upsert_replaces_only_chosen_dates(spark, scratch):
    wh = Warehouse(spark, scratch)
    etl.run_daily_etl(wh, feed_df(spark, [sale(1, "D1")], day="2024-06-25"), date(2024, 6, 25), run_ts=RUN_TS)
    etl.run_daily_etl(wh, feed_df(spark, [sale(2, "D2")]), AS_OF, run_ts=RUN_TS)
    later = datetime(2024, 7, 1, tzinfo=timezone.utc)
    dates = spark.createDataFrame([(AS_OF,), (date(2024, 6, 20),)], "summary_date date")
    etl.upsert_daily_summary(wh, dates, later)
    rows = {r.summary_date: r for r in wh.table("daily_summary").collect()}
    assert set(rows) == {date(2024, 6, 20), date(2024, 6, 25), AS_OF}
    assert rows[date(2024, 6, 25)].updated_at == RUN_TS.replace(tzinfo=None)
    assert rows[AS_OF].updated_at == later.replace(tzinfo=None) and rows[AS_OF].transaction_count == 1
    assert rows[date(2024, 6, 20)].transaction_count == 0


def test_backfill_summarises_every_extracted_date(spark, scratch):
    wh = Warehouse(spark, scratch)
    feed = feed_df(spark, [sale(100, "E1")], day="2024-06-25").unionByName(feed_df(spark, DIRTY))
    report, summary = etl.run_backfill(wh, feed)
    got = {r.summary_date: r.transaction_count for r in summary.collect()}
    assert got == {date(2024, 6, 25): 1, AS_OF: 7}
    assert report.records_processed == 18


def test_daily_run_from_the_raw_partition(spark, scratch):
    wh = Warehouse(spark, scratch)
    feed = feed_df(spark, DIRTY).unionByName(feed_df(spark, [sale(100, "Z1")], day="2024-06-25"))
    etl.ingest_feed(wh, feed)
    batch = etl.raw_days(wh, [AS_OF])
    plan = batch._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_date" in plan and "= 2024-06-26)" in plan.split("PartitionFilters")[1]
    files = [r[0] for r in batch.select(F.input_file_name()).distinct().collect()]
    assert files and all("/sale_date=2024-06-26/" in f for f in files)
    report, summary = etl.run_daily_etl(wh, batch, AS_OF)
    assert report.records_processed == 11 and summary.collect()[0].total_sales == Decimal("2560.04")
