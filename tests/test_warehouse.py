"""Warehouse setup, layout, export and report tables."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tillflow import schemas
from tillflow.operators import reports
from tillflow.plans import dashboard, etl
from tillflow.sources import csv_export
from tillflow.sources.warehouse import Warehouse
from tests.batches import AS_OF, DIRTY, feed_df


def test_csv_export_round_trip(spark, data_dir, scratch):
    sales = Warehouse(spark, f"{data_dir}/odd").table("processed_sales")
    csv_export.write_csv(sales, f"{scratch}/csv")
    back = csv_export.read_csv(spark, f"{scratch}/csv", schemas.PROCESSED_SALES)
    assert back.exceptAll(sales).count() == 0 and sales.exceptAll(back).count() == 0
    with open(next(f for f in __import__("glob").glob(f"{scratch}/csv/*.csv")), encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(schemas.PROCESSED_SALES.fieldNames())


def test_dashboard_refresh_replaces_reports(spark, data_dir, scratch):
    source = Warehouse(spark, f"{data_dir}/sf0.001")
    target = Warehouse(spark, scratch)
    first = dashboard.dashboard_refresh(source, target, date(2025, 6, 30)).collect()
    again = {r.report_name: r.row_count for r in dashboard.dashboard_refresh(source, target, date(2025, 6, 30)).collect()}
    assert {r.report_name: r.row_count for r in first} == again and set(again) == set(dashboard.REPORT_NAMES)
    empty = {r.report_name: r.row_count for r in dashboard.dashboard_refresh(source, target, date(2030, 1, 1)).collect()}
    assert empty["top_products"] == 0 and empty["kpi_report"] == 0
    assert spark.read.parquet(target.path("report_top_products")).columns[0] == "rank"


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_dashboard_reports_equal_their_queries_from_one_read(spark, data_dir, sample):
    wh, day = Warehouse(spark, f"{data_dir}/{sample}"), date(2025, 6, 30)
    sales, summary = wh.table("processed_sales"), wh.table("daily_summary")
    totals = reports.window_totals(sales, day, 60).persist()
    assert totals._jdf.queryExecution().optimizedPlan().toString().count("FileScan parquet") == 1
    made = dashboard.report_sets(summary, totals, day, 7)
    own = {
        "kpi_report": reports.kpi_report(summary, day),
        "sales_by_category": reports.sales_by_category(sales, day, 60),
        "sales_by_region": reports.sales_by_region(sales, day, 60),
        "top_products": reports.top_products(sales, day, 60, 7),
        "sales_time_series": reports.sales_time_series(sales, day, 60),
        "category_share": reports.category_share(sales, day, 60),
    }
    assert list(made) == dashboard.REPORT_NAMES
    for name, expected in own.items():
        assert made[name].dtypes == expected.dtypes, name
        assert made[name].collect() == expected.collect(), name
    totals.unpersist()


def test_run_log_only_grows(spark, scratch):
    wh = Warehouse(spark, scratch)
    run_ts = datetime(2024, 6, 27, 3, 0)
    etl.run_daily_etl(wh, feed_df(spark, DIRTY), AS_OF, run_ts=run_ts)
    before = wh.table("etl_run_log").collect()
    etl.run_daily_etl(wh, feed_df(spark, DIRTY), AS_OF)
    after = wh.table("etl_run_log").collect()
    assert len(after) == len(before) + 1 and set(before) <= set(after)
    new = [r for r in after if r not in before][0]
    assert (new.status, new.records_processed, new.records_inserted, new.error_message) == ("SUCCESS", 17, 0, None)
    assert new.duration_seconds > 0 and len({r.run_id for r in after}) == 2


def test_jobs_write_only_what_is_new(spark, data_dir):
    """A daily run leaves the stored tables alone and writes the new sales, one summary and one log row."""
    from datetime import date, datetime

    from tillflow.plans import etl
    from tillflow.sources.warehouse import layered_warehouse

    wh = layered_warehouse(spark, f"{data_dir}/sf0.001")
    as_of, run_ts = date(2025, 6, 30), datetime(2025, 7, 1, 3)
    stored = {n: wh.table(n).count() for n in ("processed_sales", "daily_summary", "etl_run_log")}
    report, _ = etl.run_daily_etl(wh, wh.table("sales_feed"), as_of, run_ts=run_ts)
    written = Warehouse(spark, wh.root)
    assert written.table("daily_summary").count() == written.table("etl_run_log").count() == 1
    new = written.table("processed_sales").count() if written.exists("processed_sales") else 0
    assert new == report.records_inserted
    assert wh.table("processed_sales").count() == stored["processed_sales"] + new
    assert wh.table("daily_summary").where(f"summary_date = '{as_of}'").count() == 1
    logged = written.table("etl_run_log").first()
    assert logged.run_id == report.run_id and logged.run_date == run_ts


def test_commands_change_the_named_warehouse(spark, data_dir, scratch):
    from datetime import date

    from tillflow.__main__ import change_warehouse

    root, day = f"{scratch}/own", date(2025, 6, 30)
    for name in ("sales_feed", "catalogue"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    assert {r.row_count for r in change_warehouse(spark, "setup", root, day, 0).collect()} == {0}
    first = {r.table_name: (r.rows_before, r.rows_after) for r in change_warehouse(spark, "run", root, day, 0).collect()}
    assert first["raw_sales"][1] > 0 and first["daily_summary"] == first["etl_run_log"] == (0, 1)
    again = {r.table_name: r.rows_after - r.rows_before for r in change_warehouse(spark, "run", root, day, 0).collect()}
    assert again == {"raw_sales": 0, "processed_sales": 0, "daily_summary": 0, "etl_run_log": 1}
    counted = change_warehouse(spark, "generate", root, day, 25).first().row_count
    assert counted == first["raw_sales"][1] + 25
    assert change_warehouse(spark, "load", root, day, 0).first().transaction_count >= 25
