"""Cleaning rules on a hand-written dirty batch, and laws over the odd tables."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tests.batches import AS_OF, DIRTY, feed_df
from tillflow.operators import cleaning
from tillflow.plans import etl
from tillflow.sources.warehouse import Warehouse


def test_clean_sales_applies_rules_in_order(spark):
    out = {r.transaction_id: r for r in cleaning.clean_sales(feed_df(spark, DIRTY)).collect()}
    assert sorted(out) == ["T01", "T02", "T03", "T04", "T09", "T10", "T12", "T13"]
    assert out["T03"].quantity == 1  # unparsable quantity defaults to one
    assert out["T04"].quantity == 2 and out["T04"].total_amount == Decimal("120.00")  # truncation
    assert out["T10"].ingest_seq == 11 and out["T10"].total_amount == Decimal("80.00")  # newest positive row wins
    assert out["T12"].total_amount == Decimal("0.12")  # half to even
    t09 = out["T09"]
    assert (t09.product_name, t09.category, t09.customer_id, t09.region) == ("Unknown Product", "Other", "CUST-00000", "Unknown")
    assert out["T13"].sale_time is None
    assert all(r.sale_date == AS_OF for r in out.values())


def test_parsing_edge_values(spark):
    rows = [(i, t) for i, t in enumerate([" 4 ", "2.9", "-0.5", "1e400", "NaN", "$5", "1d", "", None, "+3", "2.5e1", ".5", "inf"])]
    df = spark.createDataFrame(rows, "ingest_seq bigint, quantity string").withColumn("unit_price", F.col("quantity"))
    q = {r.ingest_seq: r.quantity for r in cleaning.quantity_view(df).collect()}
    p = {r.ingest_seq: r.unit_price for r in cleaning.unit_price_view(df).collect()}
    assert [q[i] for i in range(13)] == [4, 2, 0, 1, 1, 1, 1, 1, 1, 3, 25, 0, 1]
    assert [p[i] for i in range(13)] == [4.0, 2.9, -0.5, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 3.0, 25.0, 0.5, 0.0]


def test_date_parsing(spark):
    texts = ["2025-03-04", "2025-03-04 14:22:00", "2025-03-04T14:22:00", "03/04/2025", "2025-02-30", "2025-13-01", "20250304", "", None, "2025-3-4"]
    df = spark.createDataFrame(list(enumerate(texts)), "ingest_seq bigint, sale_date string")
    got = {r.ingest_seq: r.sale_date for r in cleaning.sale_date_view(df).collect()}
    d = date(2025, 3, 4)
    assert [got[i] for i in range(len(texts))] == [d, d, d, None, None, None, None, None, None, None]


def test_line_total_rounds_the_double_product(spark):
    df = spark.createDataFrame([(1, "1", "1.015"), (2, "1", "0.125"), (3, "3", "19.995")], "ingest_seq bigint, quantity string, unit_price string").withColumn(
        "sale_date", F.lit("2025-01-01")
    )
    got = {r.ingest_seq: r.total_amount for r in cleaning.total_amount_view(df).collect()}
    assert got == {1: Decimal("1.01"), 2: Decimal("0.12"), 3: Decimal("59.98")}


def test_direct_route_and_ingest_route_match_expected_totals(spark, scratch):
    feed = feed_df(spark, DIRTY)
    direct = Warehouse(spark, f"{scratch}/direct")
    report, summary = etl.run_daily_etl(direct, feed, AS_OF)
    s = summary.collect()[0]
    assert (report.records_processed, report.records_inserted) == (17, 7)
    assert (s.total_sales, s.total_quantity, s.transaction_count) == (Decimal("2585.04"), 14, 7)
    assert (s.average_transaction_value, s.top_category, s.top_region) == (Decimal("369.29"), "Electronics", "North")

    routed = Warehouse(spark, f"{scratch}/routed")
    assert etl.ingest_feed(routed, feed) == 11
    raw = routed.table("raw_sales").withColumn("sale_date", F.col("sale_date").cast("string"))
    _, summary = etl.run_daily_etl(routed, raw, AS_OF)
    s = summary.collect()[0]
    assert (s.total_sales, s.total_quantity, s.transaction_count) == (Decimal("2560.04"), 13, 7)
    assert (s.average_transaction_value, s.top_category, s.top_region) == (Decimal("365.72"), "Electronics", "North")


def test_quarantine_reasons(spark):
    processed = spark.createDataFrame([("T02",)], "transaction_id string")
    got = {r.ingest_seq: r.reason for r in cleaning.quarantine_rejects(feed_df(spark, DIRTY), processed).collect()}
    assert got == {
        2: "already_loaded", 5: "bad_quantity_or_price", 6: "bad_quantity_or_price", 7: "bad_quantity_or_price",
        8: "bad_quantity_or_price", 10: "superseded", 12: "bad_quantity_or_price", 13: "superseded", 14: "invalid",
        15: "invalid", 17: "missing_field",
    }


def test_laws_on_odd_tables(spark, data_dir):
    feed = Warehouse(spark, f"{data_dir}/odd").table("sales_feed")
    once = cleaning.dedup_newest(feed)
    assert once.count() == cleaning.dedup_newest(once).count()
    assert once.subtract(cleaning.dedup_newest(once)).count() == 0
    counts = cleaning.cleaning_counts(feed).agg(F.sum("extracted"), F.sum("kept"), F.sum("removed")).collect()[0]
    assert counts[0] == feed.count() and counts[1] == cleaning.clean_sales(feed).count() and counts[0] == counts[1] + counts[2]
    clean = cleaning.clean_sales(feed)
    assert clean.count() == clean.select("transaction_id").distinct().count()
    assert clean.where((F.col("total_amount") <= 0) | F.col("sale_date").isNull()).count() == 0


def test_partition_count_does_not_change_results(spark, data_dir):
    feed = Warehouse(spark, f"{data_dir}/sf0.001").table("sales_feed")
    a = cleaning.clean_sales(feed)
    b = cleaning.clean_sales(feed.repartition(13))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_extract_is_newest_first_and_nulls_form_one_group(spark):
    from tillflow.operators.quality import extract_daily_batch

    feed = feed_df(spark, DIRTY)
    rows = extract_daily_batch(feed.unionByName(feed), AS_OF, max_rows=5).collect()
    assert [r.ingest_seq for r in rows] == [17, 16, 15, 14, 13]
    nulls = feed_df(spark, [(20, None, "Hat", "Clothing", "1", "5.00", "09:00:00", "C", "North"), (21, None, "Hat", "Clothing", "1", "6.00", "09:00:00", "C", "North")])
    newest = {r.transaction_id: r.ingest_seq for r in cleaning.dedup_newest(feed.unionByName(nulls)).collect()}
    assert newest[None] == 21 and newest["T10"] == 11 and newest["T11"] == 14
