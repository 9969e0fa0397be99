"""Time-series, customer and approximate queries against brute-force pandas
over the smallest sample."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillflow.operators import  segments, timeseries
from tillflow.operators.history import revenue_as_known
from tillflow.plans import jobs
from tillflow.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def sales(spark, data_dir):
    return Warehouse(spark, f"{data_dir}/sf0.01").table("processed_sales")


@pytest.fixture(scope="module")
def daily(sales):
    pdf = sales.select("sale_date", F.col("total_amount").cast("double").alias("t"), "category").toPandas()
    pdf["sale_date"] = pd.to_datetime(pdf["sale_date"])
    days = pd.date_range(pdf["sale_date"].min(), pdf["sale_date"].max(), freq="D")
    return pdf, days


def test_rolling_seven_days(sales, daily):
    pdf, days = daily
    rev = pdf.groupby("sale_date")["t"].sum().reindex(days, fill_value=0.0)
    r7 = rev.rolling(7, min_periods=1).sum()
    got = timeseries.rolling_7day_revenue(sales).toPandas().set_index("sale_date")
    assert len(got) == len(days)
    for d in days[::17]:
        row = got.loc[d.date()]
        assert math.isclose(float(row.revenue), rev[d], abs_tol=0.005)
        assert math.isclose(float(row.revenue_7d), r7[d], abs_tol=0.005)
        assert math.isclose(float(row.avg_7d), r7[d] / 7, abs_tol=0.006)


def test_anomaly_baseline(sales, daily):
    pdf, days = daily
    rev = pdf.groupby("sale_date")["t"].sum().reindex(days, fill_value=0.0)
    got = timeseries.revenue_anomaly_days(sales, 28, 3.0).toPandas().set_index("sale_date")
    present = set(pdf["sale_date"].dt.date)
    expected_days = [d for d in days[28:] if d.date() in present]
    assert len(got) == len(expected_days)
    for d in expected_days[::13]:
        window = rev[d - pd.Timedelta(days=28): d - pd.Timedelta(days=1)]
        mean, std = window.mean(), window.std(ddof=0)
        row = got.loc[d.date()]
        assert math.isclose(row.baseline_mean, mean, rel_tol=1e-9)
        assert math.isclose(row.baseline_std, std, rel_tol=1e-6)
        z = (rev[d] - mean) / std
        assert math.isclose(row.z_score, z, rel_tol=1e-6) and row.is_anomaly == (abs(z) > 3)


def test_trend_fit_matches_least_squares(sales, daily):
    pdf, days = daily
    got = timeseries.revenue_trend_fit(sales).toPandas().set_index("category")
    x = np.arange(len(days))
    for cat, part in pdf.groupby("category"):
        y = part.groupby("sale_date")["t"].sum().reindex(days, fill_value=0.0).to_numpy()
        slope, intercept = np.polyfit(x, y, 1)
        r2 = np.corrcoef(x, y)[0, 1] ** 2
        row = got.loc[cat]
        assert row.days == len(days)
        assert math.isclose(row.slope_per_day, slope, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(row.intercept, intercept, rel_tol=1e-6)
        assert math.isclose(row.r2, r2, rel_tol=1e-6)


def test_segments_cover_every_customer(sales):
    seg = segments.customer_segments(sales, k=4)
    pdf = seg.toPandas()
    assert len(pdf) == sales.select("customer_id").distinct().count()
    assert set(pdf.segment) <= {1, 2, 3, 4}
    means = pdf.groupby("segment")["monetary"].apply(lambda s: s.astype(float).mean())
    assert list(means.index) == sorted(means.index) and means.is_monotonic_decreasing


def test_unsettled_segments_are_an_error(sales):
    with pytest.raises(RuntimeError, match="settled"):
        segments.customer_segments(sales, k=4, max_iter=1)


def test_forecast_shape(sales):
    fc = timeseries.daily_revenue_forecast(sales, horizon=14, history_days=56)
    pairs = sales.select("category", "region").distinct().count()
    pdf = fc.toPandas()
    assert len(pdf) <= pairs * 14 and (pdf.forecast_revenue >= 0).all()
    assert pdf.groupby(["category", "region"]).size().max() == 14


def test_forecast_matches_brute_force(sales):
    hist_days, horizon = 56, 7
    fc = timeseries.daily_revenue_forecast(sales, horizon=horizon, history_days=hist_days).toPandas()
    pdf = sales.select("category", "region", "sale_date", F.col("total_amount").cast("double").alias("t")).toPandas()
    pdf["sale_date"] = pd.to_datetime(pdf["sale_date"])
    end = pdf["sale_date"].max()
    start = end - pd.Timedelta(days=hist_days - 1)
    days = pd.date_range(start, end, freq="D")
    window = pdf[pdf.sale_date >= start]
    series = window.groupby(["category", "region"]).size().sort_values(ascending=False).index[:4]
    x = np.arange(hist_days)
    for cat, reg in series:
        y = window[(window.category == cat) & (window.region == reg)].groupby("sale_date")["t"].sum().reindex(days, fill_value=0.0).to_numpy()
        slope, intercept = np.polyfit(x, y, 1)
        resid = y - (intercept + slope * x)
        effect = pd.Series(resid).groupby(days.dayofweek).mean()
        got = fc[(fc.category == cat) & (fc.region == reg)].sort_values("forecast_date")
        assert len(got) == horizon
        for _, row in got.iterrows():
            d = pd.Timestamp(row.forecast_date)
            xi = (d - start).days
            want = max(0.0, intercept + slope * xi + effect[d.dayofweek])
            assert math.isclose(row.forecast_revenue, want, rel_tol=1e-6, abs_tol=1e-6)


def test_segments_are_a_settled_clustering(sales):
    pdf = segments.customer_segments(sales, k=4).toPandas()
    feats = np.column_stack([
        pdf.recency_days.astype(float),
        np.log1p(pdf.frequency.astype(float)),
        np.log1p(pdf.monetary.astype(float).clip(lower=0)),
    ])
    z = (feats - feats.mean(axis=0)) / feats.std(axis=0, ddof=1)
    centres = np.vstack([z[pdf.segment.to_numpy() == s].mean(axis=0) for s in sorted(pdf.segment.unique())])
    nearest = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1) + 1
    ranked = {s: i + 1 for i, s in enumerate(sorted(pdf.segment.unique()))}
    assigned = pdf.segment.map(ranked).to_numpy()
    assert (nearest == assigned).mean() > 0.99


def test_revenue_as_known_does_not_depend_on_the_session_time_zone(spark, data_dir):
    feed = Warehouse(spark, f"{data_dir}/sf0.001").table("sales_feed")
    expected = sorted(map(tuple, revenue_as_known(feed).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert sorted(map(tuple, revenue_as_known(feed).collect())) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_every_series_gets_a_forecast_and_no_sales_no_segments(spark, data_dir):
    sales = Warehouse(spark, f"{data_dir}/sf0.001").table("processed_sales")
    series = jobs.daily_revenue_forecast(spark, f"{data_dir}/sf0.001").select("category", "region").distinct()
    assert series.exceptAll(sales.select("category", "region").distinct()).count() == 0
    assert series.count() == sales.select("category", "region").distinct().count()
    assert segments.customer_segments(sales.limit(0)).columns == segments.customer_segments(sales).columns
    assert segments.customer_segments(sales.limit(0)).count() == 0
