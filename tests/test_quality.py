"""Feed health checks on made-up rows: spellings, Unicode forms, catalogue
disagreements, price bands and repeated ids."""

from __future__ import annotations

import unicodedata

from tests.batches import feed_df, sale
from tillflow.operators import quality


def _catalogue(spark):
    # A made-up catalogue for these tests.
    rows = [("Café Apron", "Apparel", 18.20), ("Gift Card", "Electronics", 25.0), ("Gift Card", "Toys", 50.0), ("Mouse", "Electronics", 25.5)]
    return spark.createDataFrame(rows, "product_name string, category string, base_price double")


def test_unknown_names_and_trivial_fixes(spark):
    nfd = unicodedata.normalize("NFD", "Café Apron")
    feed = feed_df(spark, [
        sale(1, "A", product=nfd, category="Apparel"),
        sale(2, "B", product=" café apron ", category="Apparel"),
        sale(3, "C", product="Mystery Box"),
        sale(4, "D", product="Mouse"),
    ])
    got = {r.product_name: (r.rows, r.fixable, r.matched_name) for r in quality.unknown_product_names(feed, _catalogue(spark)).collect()}
    assert got == {nfd: (1, True, "Café Apron"), " café apron ": (1, True, "Café Apron"), "Mystery Box": (1, False, None)}


def test_label_variants(spark):
    feed = feed_df(spark, [
        sale(1, "A", category="electronics", region=" north"),
        sale(2, "B", category="Electronics", region="North"),
        sale(3, "C", category="TOYS ", region="Atlantis"),
        sale(4, "D", category="toys", region="EAST"),
    ])
    got = {(r.column_name, r.raw_value): (r.canonical_value, r.rows) for r in quality.label_variants(feed, _catalogue(spark)).collect()}
    assert got == {
        ("category", "electronics"): ("Electronics", 1),
        ("category", "TOYS "): ("Toys", 1),
        ("category", "toys"): ("Toys", 1),
        ("region", " north"): ("North", 1),
        ("region", "EAST"): ("East", 1),
    }


def test_category_mismatch_and_price_band(spark):
    feed = feed_df(spark, [
        sale(1, "A", product="Gift Card", category="Grocery", price="30.00"),
        sale(2, "B", product="Gift Card", category="Toys", price="58.00"),
        sale(3, "C", product="Mouse", category="Electronics", price="21.67"),
        sale(4, "D", product="Mouse", category="Electronics", price="21.668"),
    ])
    mm = [(r.product_name, r.category, r.rows, r.catalogue_categories) for r in quality.category_mismatch(feed, _catalogue(spark)).collect()]
    assert mm == [("Gift Card", "Grocery", 1, "Electronics|Toys")]
    band = sorted(r.ingest_seq for r in quality.price_out_of_band(feed, _catalogue(spark)).collect())
    assert band == [2, 4]


def test_duplicates_report_disagreement(spark):
    feed = feed_df(spark, [sale(1, "A"), sale(2, "A"), sale(3, "B"), sale(4, "B", price="11.00"), sale(5, "C")])
    copies = feed.unionByName(feed)
    got = {r.transaction_id: (r.arrivals, r.first_seq, r.last_seq, r.values_differ) for r in quality.duplicate_transactions(copies).collect()}
    assert got == {"A": (2, 1, 2, False), "B": (2, 3, 4, True)}


def test_profile_counts_copies_once(spark):
    feed = feed_df(spark, [sale(1, "A", region=""), sale(2, None), sale(3, "A")])
    prof = {r.column_name: (r.rows, r.nulls, r.empties, r.distinct_values) for r in quality.feed_column_profile(feed.unionByName(feed)).collect()}
    assert prof["transaction_id"] == (3, 1, 0, 1)
    assert prof["region"] == (3, 0, 1, 2)
    assert prof["ingest_seq"] == (3, 0, 0, 3)
    assert prof["created_at"] == (3, 0, 0, 1)


def test_late_arrivals_use_the_utc_arrival_date(spark):
    from datetime import datetime

    # Made-up arrivals: one on the sale day, one two days late at 23:30 UTC.
    on_time = feed_df(spark, [sale(1, "A")], day="2024-06-26", arrived=datetime(2024, 6, 26, 12, 0))
    late = feed_df(spark, [sale(2, "B")], day="2024-06-26", arrived=datetime(2024, 6, 28, 23, 30))
    feed = on_time.unionByName(late)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append([(r.arrived, r.late, r.max_lag_days) for r in quality.late_arrivals(feed, 1).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert results[0] == results[1] == results[2] == [(2, 1, 2)]
