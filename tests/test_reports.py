"""Dashboard reports: window edges, ties, order, mean sale total and display text."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tillflow import schemas
from tillflow.operators import reports

AS_OF = date(2024, 6, 26)


def _sales(spark, rows):
    """Made-up loaded sales: (id, product, category, quantity, total, date, region)."""
    full = [
        (tid, p, c, q, float(t) / q, Decimal(t), d, "10:00:00", "CUST-10001", r, datetime(2024, 6, 27))
        for tid, p, c, q, t, d, r in rows
    ]
    return spark.createDataFrame(full, schemas.PROCESSED_SALES)


def test_window_is_inclusive_and_open_ended(spark):
    df = _sales(spark, [
        ("a", "Mouse", "Electronics", 1, "1.00", date(2024, 5, 26), "North"),
        ("b", "Mouse", "Electronics", 1, "1.00", date(2024, 5, 27), "North"),
        ("c", "Mouse", "Electronics", 1, "1.00", date(2024, 6, 26), "North"),
        ("d", "Mouse", "Electronics", 1, "1.00", date(2024, 6, 27), "North"),
    ])
    got = [r.date for r in reports.sales_time_series(df, AS_OF, 30).collect()]
    assert got == [date(2024, 5, 27), date(2024, 6, 26), date(2024, 6, 27)]
    with pytest.raises(ValueError):
        reports.trailing_window(df, AS_OF, -1)


def test_avg_price_is_the_mean_sale_total(spark):
    df = _sales(spark, [("a", "Pen", "Office", 2, "20.00", AS_OF, "North"), ("b", "Pen", "Office", 4, "40.00", AS_OF, "North")])
    r = reports.top_products(df, AS_OF).collect()[0]
    assert (r.avg_price, r.total_quantity, r.transaction_count) == (Decimal("30.00"), 6, 2)


def test_top_products_limit_and_order(spark):
    rows = [(f"t{i}", f"P{i:02d}", "Toys", 1, f"{i}.00", AS_OF, "North") for i in range(1, 16)]
    top = reports.top_products(_sales(spark, rows), AS_OF, 30, 10).collect()
    assert [r.product_name for r in top] == [f"P{i:02d}" for i in range(15, 5, -1)]
    assert [r.rank for r in top] == list(range(1, 11))


def test_display_text(spark):
    df = spark.createDataFrame([(Decimal("1234567.50"), 1234, "")], "v decimal(28,2), n bigint, label string")
    from tillflow.functions.formatting import currency_text, integer_text, label_text

    r = df.selectExpr("v", "n", "label", "cast(null as decimal(28,2)) as nothing").select(
        currency_text("v"), integer_text("n"), label_text("label"), currency_text("nothing")
    ).collect()[0]
    assert tuple(r) == ("$1,234,567.50", "1,234", "N/A", "N/A")


def test_shares_sum_to_one(spark, data_dir):
    from tillflow.sources.warehouse import Warehouse

    sales = Warehouse(spark, f"{data_dir}/sf0.01").table("processed_sales")
    shares = [r.share for r in reports.category_share(sales, date(2025, 6, 30)).collect()]
    assert abs(sum(shares) - 1) < 1e-9
    per_region = reports.region_category_totals(sales, date(2025, 6, 30)).groupBy("region").sum("share_of_region").collect()
    assert all(abs(r[1] - 1) < 1e-9 for r in per_region)


def test_kpi_of_missing_date_is_empty(spark, data_dir):
    from tillflow.sources.warehouse import Warehouse

    stored = Warehouse(spark, f"{data_dir}/sf0.01").table("daily_summary")
    assert reports.kpi_report(stored, date(1999, 1, 1)).count() == 0


def test_report_orders(spark, data_dir):
    from tillflow.sources.warehouse import Warehouse

    sales = Warehouse(spark, f"{data_dir}/sf0.01").table("processed_sales")
    as_of = date(2025, 6, 30)
    by_cat = [(r.sale_date, r.total_sales, r.category) for r in reports.sales_by_category(sales, as_of).collect()]
    assert by_cat == sorted(by_cat, key=lambda t: (-t[0].toordinal(), -t[1], t[2]))
    by_reg = [(r.sale_date, r.total_sales, r.region) for r in reports.sales_by_region(sales, as_of).collect()]
    assert by_reg == sorted(by_reg, key=lambda t: (-t[0].toordinal(), -t[1], t[2]))
    series = [r.date for r in reports.sales_time_series(sales, as_of).collect()]
    assert series == sorted(series)
    for df, key in ((reports.category_totals(sales, as_of), "category"), (reports.region_totals(sales, as_of), "region")):
        rows = [(r.total_sales, r[key]) for r in df.collect()]
        assert rows == sorted(rows, key=lambda t: (-t[0], t[1]))
