"""Synthetic batches: formats, ranges and repeatability."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from tillflow.operators.generator import generate_sales
from tillflow.plans import etl
from tillflow.sources.warehouse import Warehouse


def test_rows_follow_the_domains(spark, data_dir):
    cat = Warehouse(spark, f"{data_dir}/sf0.001").table("catalogue")
    df = generate_sales(cat, 500, date(2025, 6, 30), seed=3, first_seq=10)
    rows = df.collect()
    assert len(rows) == 500 and sorted(r.ingest_seq for r in rows) == list(range(10, 510))
    prices = {(r.product_name, r.category): r.base_price for r in cat.collect()}
    for r in rows:
        assert len(r.transaction_id) == 14 and r.transaction_id.startswith("TXN-")
        assert all(ch.isdigit() or "A" <= ch <= "Z" for ch in r.transaction_id[4:])
        assert 1 <= int(r.quantity) <= 10
        base = prices[(r.product_name, r.category)]
        assert round(base * 0.85, 2) - 0.005 <= float(r.unit_price) <= round(base * 1.15, 2) + 0.005
        assert r.unit_price == f"{float(r.unit_price):.2f}"
        assert r.sale_date == "2025-06-30"
        hh, mm, ss = r.sale_time.split(":")
        assert 8 <= int(hh) <= 22 and 0 <= int(mm) <= 59 and ss == "00"
        assert 10000 <= int(r.customer_id[5:]) <= 99999
        assert r.region in {"North", "South", "East", "West", "Central"}


def test_same_parameters_same_rows_whatever_the_layout(spark, data_dir):
    cat = Warehouse(spark, f"{data_dir}/sf0.001").table("catalogue")
    a = generate_sales(cat, 300, seed=5, first_seq=1)
    b = generate_sales(cat.repartition(7), 300, seed=5, first_seq=1).repartition(5)
    assert a.exceptAll(b).count() == 0
    c = generate_sales(cat, 300, seed=6, first_seq=1)
    assert a.exceptAll(c).count() > 250


def test_generated_batch_ingests_and_loads(spark, data_dir, scratch):
    cat = Warehouse(spark, f"{data_dir}/sf0.001").table("catalogue")
    wh = Warehouse(spark, scratch)
    batch = generate_sales(cat, 200, date(2025, 6, 30), seed=1, first_seq=1)
    inserted = etl.ingest_generated(wh, batch)
    assert inserted == batch.select("transaction_id").distinct().count()
    report, summary = etl.run_daily_etl(wh, batch.withColumn("created_at", F.current_timestamp()), date(2025, 6, 30))
    assert report.records_inserted == inserted and summary.collect()[0].transaction_count == inserted
