"""Physical plans: pruning, pushdown, top-k and no Python in the hot path."""

from __future__ import annotations

import re
from datetime import date

from tillflow.operators import cleaning, reports
from tillflow.plans import corrections
from tillflow.sources.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, data_dir):
    sales = Warehouse(spark, f"{data_dir}/sf0.001").table("processed_sales")
    plan = _plan(reports.category_totals(sales, date(2025, 6, 30)))
    assert "ReadSchema: struct<category:string,total_amount:decimal(18,2),sale_date:date>" in plan


def test_daily_extract_pushes_its_date_filter(spark, data_dir):
    from tillflow.operators.quality import extract_daily_batch

    feed = Warehouse(spark, f"{data_dir}/sf0.001").table("sales_feed")
    assert "StringStartsWith(sale_date,2025-06-30)" in _plan(extract_daily_batch(feed, date(2025, 6, 30)))


def test_cleaning_stays_in_the_jvm(spark, data_dir):
    feed = Warehouse(spark, f"{data_dir}/sf0.001").table("sales_feed")
    plan = _plan(cleaning.clean_sales(feed))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_cleaned_sales_join_stored_ones_without_another_shuffle(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.001")
    found = corrections.find_corrections(wh.table("sales_feed"), wh.table("processed_sales").hint("merge"))
    # One shuffle of the feed and one of the stored sales.
    assert _plan(found).count("Exchange hashpartitioning(transaction_id") == 2


def test_top_products_is_a_top_k(spark, data_dir):
    sales = Warehouse(spark, f"{data_dir}/sf0.001").table("processed_sales")
    assert "TakeOrderedAndProject" in _plan(reports.top_products(sales, date(2025, 6, 30)))
