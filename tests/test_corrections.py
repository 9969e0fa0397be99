"""Changes to stored sales: corrections, label repair, erasure and safe replacement.

All rows here are made up for the tests."""

from __future__ import annotations

import os
import shutil
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.batches import feed_df, sale
from tillflow import schemas
from tillflow.__main__ import change_warehouse
from tillflow.plans import corrections, cube, etl
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming import corrected_totals

LOADED = datetime(2024, 6, 27, 1)
LATER = datetime(2024, 6, 28, 9)
DAYS = [date(2024, 6, d) for d in (24, 25, 26)]


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def stocked(spark, scratch) -> Warehouse:
    """Four sales on three days, with summaries and a cube."""
    wh = Warehouse(spark, f"{scratch}/wh")
    feed = feed_df(spark, [sale(1, "A", price="10.00")], "2024-06-24")
    feed = feed.union(feed_df(spark, [sale(2, "B", price="20.00"), sale(3, "C", price="30.00")], "2024-06-25"))
    etl.run_backfill(wh, feed.union(feed_df(spark, [sale(4, "D", price="40.00")], "2024-06-26")), LOADED)
    cube.refresh(wh)
    return wh


def test_corrections_move_sales_and_renew_only_their_days(spark, stocked):
    untouched = stocked.table("daily_summary").where("summary_date = '2024-06-26'").collect()
    feed = feed_df(spark, [sale(5, "A", price="11.00"), sale(6, "D", price="99.00")], "2024-06-25", LATER)
    feed = feed.union(feed_df(spark, [sale(7, "D", price="40.00")], "2024-06-26", LATER))  # the newest equals what is stored
    feed = feed.union(feed_df(spark, [sale(8, "B", price="1.00")], "2024-06-25", datetime(2024, 6, 26)))  # came before the load
    feed = feed.union(feed_df(spark, [sale(9, "C", price="31.00", time_=None), sale(10, "E")], "2024-06-25", LATER))
    found = corrections.apply_corrections(stocked, feed, LATER)
    assert rows(found) == [("A", DAYS[0], DAYS[1], Decimal("10.00"), Decimal("11.00"))]
    stored = {r.transaction_id: (r.sale_date, r.total_amount, r.processed_at) for r in stocked.table("processed_sales").collect()}
    assert stored["A"] == (DAYS[1], Decimal("11.00"), LATER) and stored["B"] == (DAYS[1], Decimal("20.00"), LOADED) and len(stored) == 4
    summaries = {r.summary_date: (r.total_sales, r.transaction_count) for r in stocked.table("daily_summary").collect()}
    assert summaries == {DAYS[0]: (None, 0), DAYS[1]: (Decimal("61.00"), 3), DAYS[2]: (Decimal("40.00"), 1)}
    assert stocked.table("daily_summary").where("summary_date = '2024-06-26'").collect() == untouched
    assert corrections.apply_corrections(stocked, feed, LATER).count() == 0
    assert rows(cube.read(stocked)) == rows(cube.totals_with_subtotals(stocked.table("processed_sales")).drop("level", "loaded_until"))


def test_stopped_replacement_of_days_is_completed(spark, stocked, monkeypatch):
    feed = feed_df(spark, [sale(5, "A", price="11.00")], "2024-06-25", LATER)
    before = rows(stocked.table("processed_sales"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "_apply", stop)
        with pytest.raises(RuntimeError):
            corrections.apply_corrections(stocked, feed, LATER)
    assert rows(stocked.table("processed_sales")) == before
    again = Warehouse(spark, stocked.root)
    again.finish_replacing("processed_sales")
    assert {r.transaction_id: r.sale_date for r in again.table("processed_sales").collect()}["A"] == DAYS[1]
    later = feed_df(spark, [sale(6, "A", price="12.00")], "2024-06-24", datetime(2024, 6, 29))
    assert corrections.apply_corrections(again, later, datetime(2024, 6, 30)).count() == 1
    again.finish_replacing("processed_sales")  # what was completed isn't done again
    assert again.table("processed_sales").where("transaction_id = 'A'").first().total_amount == Decimal("12.00")


def test_replaced_days_are_laid_out_by_date_once(spark, stocked, monkeypatch):
    saved = []
    save = Warehouse._save
    monkeypatch.setattr(Warehouse, "_save", lambda self, path, name, *a, **b: saved.append(name) or save(self, path, name, *a, **b))
    stocked.replace_days("processed_sales", stocked.table("processed_sales").where("transaction_id = 'B'"), DAYS[:2])
    assert saved == ["processed_sales"]
    assert rows(stocked.table("processed_sales").select("transaction_id")) == [("B",), ("D",)]


def test_repaired_labels(spark, stocked):
    catalogue = [("Café Set", "Home", 1.0), ("Mouse", "Electronics", 1.0), ("Gift", "Home", 1.0), ("Gift", "Toys", 1.0), ("PEN", "Toys", 1.0), ("Pen", "Toys", 1.0)]
    spark.createDataFrame(catalogue, schemas.CATALOGUE).write.parquet(stocked.path("catalogue"))
    batch = [
        sale(11, "F", product=" café SET", category="Other", region="north "),
        sale(12, "G", product="Gift", category="Other", region="Nowhere"),
        sale(13, "H", product="pen", category="toys", region=""),
    ]
    etl.run_backfill(stocked, feed_df(spark, batch, "2024-06-20"), LOADED)
    found = {r.transaction_id: tuple(r)[1:] for r in corrections.repair_labels(stocked, LATER).collect()}
    assert found["F"] == ("Café Set", "Home", "North", True)
    assert found["G"] == ("Gift", "Other", "Nowhere", False)
    assert found["H"] == ("pen", "Toys", "", True)
    assert found["A"] == ("Mouse", "Electronics", "North", False)
    assert stocked.table("daily_summary").where("summary_date = '2024-06-20'").first().top_category == "Home"
    assert not any(r.changed for r in corrections.repair_labels(stocked, LATER).collect())


def files_with(spark, root: str, customer: str) -> set[str]:
    found = spark.read.option("recursiveFileLookup", True).parquet(root).where(F.lower("customer_id").contains(customer.lower()))
    return {r[0].removeprefix("file://") for r in found.select(F.input_file_name()).distinct().collect()}


def test_stopped_replacement_leaves_the_old_table(spark, stocked):
    before = rows(stocked.table("processed_sales"))
    broken = stocked.table("processed_sales").withColumn("region", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        stocked.replace("processed_sales", broken)
    assert rows(Warehouse(spark, stocked.root).table("processed_sales")) == before
    stocked.replace("processed_sales", stocked.table("processed_sales").where("transaction_id <> 'A'"))
    assert stocked.table("processed_sales").count() == 3


@pytest.mark.parametrize("plain_folders", [False, True])
def test_run_on_a_delivered_warehouse_keeps_its_rows(spark, data_dir, scratch, plain_folders):
    root, day = f"{scratch}/own", date(2025, 6, 30)
    for name in ("sales_feed", "processed_sales", "daily_summary", "etl_run_log"):
        if plain_folders:
            spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
        else:
            os.makedirs(root, exist_ok=True)
            shutil.copyfile(f"{data_dir}/sf0.001/{name}.parquet", f"{root}/{name}.parquet")
    given = Warehouse(spark, f"{data_dir}/sf0.001")
    counts = {r.table_name: (r.rows_before, r.rows_after) for r in change_warehouse(spark, "run", root, day, 0).collect()}
    wh = Warehouse(spark, root)
    assert counts["processed_sales"][0] == 800 and counts["processed_sales"][1] == wh.table("processed_sales").count() > 800
    assert given.table("processed_sales").exceptAll(wh.table("processed_sales")).count() == 0
    logged = given.table("etl_run_log").count()
    assert counts["etl_run_log"] == (logged, logged + 1)
    others = F.col("summary_date") != day
    assert rows(wh.table("daily_summary").where(others)) == rows(given.table("daily_summary").where(others))
    broken = given.table("sales_feed").withColumn("region", F.raise_error(F.lit("no feed")).cast("string"))
    with pytest.raises(Exception, match="no feed"):
        etl.operate(wh, broken, day)
    assert wh.table("etl_run_log").where("status = 'FAILED' and error_message like '%no feed%'").count() == given.table("etl_run_log").where("error_message like '%no feed%'").count() + 1


def test_cube_adds_each_load_once_and_skips_old_sales(spark, stocked):
    etl.run_backfill(stocked, feed_df(spark, [sale(5, "E", price="50.00", category="")], "2024-06-24"), LATER)
    for _ in range(2):
        cube.refresh(stocked)
    assert rows(cube.read(stocked)) == rows(cube.totals_with_subtotals(stocked.table("processed_sales")).drop("level", "loaded_until"))
    assert stocked.table("sales_cube").where("loaded_until > '2024-06-27 01:00:00'").agg(F.max("transaction_count")).first()[0] == 1


def test_streamed_totals_are_found_without_python_rows(spark):
    """Calling Python for every sale would take most of the time of a large batch."""
    feed = feed_df(spark, [sale(1, "A"), sale(2, "B")], "2024-06-24")
    new = corrected_totals.newest(corrected_totals.arrivals(feed))
    plan = corrected_totals.changes(new, new)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert "Python" not in plan and "Pandas" not in plan
