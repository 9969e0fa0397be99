"""Daily revenue series: smoothing, anomaly flags, trend fits and forecasts.

A daily series has one value per calendar day, so after the first aggregate
these jobs work on (days x series) rows whatever the number of sales. Trailing
windows are computed by letting each day contribute to the later days whose
window covers it (an explode over a fixed number of offsets followed by an
aggregate), which stays partitioned instead of running a single-partition
window over the whole calendar. Days without sales count as zero without
being materialised, since they add nothing to any sum.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.parsing import round_cents


def daily_revenue(processed: DataFrame, *keys: str) -> DataFrame:
    """Exact revenue and sale count per sale_date (and optional keys)."""
    return processed.groupBy(*keys, "sale_date").agg(
        F.sum("total_amount").cast("decimal(28,2)").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
    )


def calendar(processed: DataFrame) -> DataFrame:
    """Every date from the earliest to the latest sale_date."""
    bounds = processed.agg(F.min("sale_date").alias("_lo"), F.max("sale_date").alias("_hi"))
    return bounds.where(F.col("_lo").isNotNull()).select(F.explode(F.sequence("_lo", "_hi")).alias("sale_date"))


def rolling_7day_revenue(processed: DataFrame) -> DataFrame:
    """Each calendar day's revenue with its trailing seven-day total and mean."""
    daily = daily_revenue(processed)
    covered = (
        daily.select(F.explode(F.sequence(F.col("sale_date"), F.date_add("sale_date", 6))).alias("sale_date"), "revenue")
        .groupBy("sale_date")
        .agg(F.sum("revenue").alias("revenue_7d"))
    )
    zero = F.lit(0).cast("decimal(28,2)")
    return (
        calendar(processed)
        .join(daily, "sale_date", "left")
        .join(covered, "sale_date", "left")
        .select(
            "sale_date",
            F.coalesce(F.col("revenue"), zero).alias("revenue"),
            F.coalesce(F.col("transaction_count"), F.lit(0)).cast("bigint").alias("transaction_count"),
            F.coalesce(F.col("revenue_7d"), zero).cast("decimal(28,2)").alias("revenue_7d"),
            round_cents(F.coalesce(F.col("revenue_7d"), zero) / F.lit(7)).alias("avg_7d"),
        )
    )


def revenue_anomaly_days(processed: DataFrame, lookback: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose revenue lies more than `threshold` population standard
    deviations from the mean of the `lookback` days before it (zeros included).

    Sums and sums of squares are exact decimals, so the variance has no
    floating-point cancellation.
    """
    if int(lookback) < 1:
        raise ValueError(f"lookback must be at least 1, got {lookback!r}")
    n = int(lookback)
    daily = daily_revenue(processed)
    first = processed.agg(F.min("sale_date").alias("_first"))
    baseline = (
        daily.select(
            F.explode(F.sequence(F.date_add("sale_date", 1), F.date_add("sale_date", n))).alias("sale_date"),
            F.col("revenue").alias("_r"),
        )
        .groupBy("sale_date")
        .agg(F.sum("_r").alias("_s"), F.sum(F.col("_r") * F.col("_r")).alias("_ss"))
    )
    zero = F.lit(0).cast("decimal(28,2)")
    s = F.coalesce(F.col("_s"), zero)
    ss = F.coalesce(F.col("_ss"), F.lit(0).cast("decimal(38,4)"))
    mean = s.cast("double") / n
    var = (F.lit(n) * ss - s * s).cast("double") / float(n * n)
    std = F.sqrt(F.greatest(var, F.lit(0.0)))
    eligible = daily.crossJoin(F.broadcast(first)).where(F.datediff("sale_date", "_first") >= n)
    z = F.when(F.col("baseline_std") != 0, (F.col("revenue") - F.col("baseline_mean")) / F.col("baseline_std"))
    return (
        eligible.join(baseline, "sale_date", "left")
        .select(
            "sale_date",
            F.col("revenue").cast("double").alias("revenue"),
            mean.alias("baseline_mean"),
            std.alias("baseline_std"),
        )
        .withColumn("z_score", z)
        .withColumn("is_anomaly", F.coalesce(F.abs(F.col("z_score")) > float(threshold), F.lit(False)))
    )


def _line_fit(stats: DataFrame) -> DataFrame:
    """Least-squares slope, intercept and r2 from per-series sums.

    Expects columns n (days), sy, sxy, syy (exact sums over days with sales,
    x = day offset); zero days add nothing to these sums, and the sums over x
    follow from n alone.
    """
    n = F.col("n").cast("decimal(20,0)")
    sx = (F.col("n") * (F.col("n") - 1) / 2).cast("decimal(20,0)")
    sxx = (F.col("n") * (F.col("n") - 1) * (2 * F.col("n") - 1) / 6).cast("decimal(30,0)")
    sxy_c = (n * F.col("sxy") - sx * F.col("sy")).cast("double")
    sxx_c = (n * sxx - sx * sx).cast("double")
    syy_c = (n * F.col("syy") - F.col("sy") * F.col("sy")).cast("double")
    slope = F.when(F.lit(sxx_c) != 0, sxy_c / sxx_c)
    intercept = (F.col("sy").cast("double") - F.coalesce(slope, F.lit(0.0)) * sx.cast("double")) / F.col("n")
    r2 = F.when((syy_c != 0) & (sxx_c != 0), (sxy_c * sxy_c) / (sxx_c * syy_c))
    return stats.withColumn("slope_per_day", slope).withColumn("intercept", intercept).withColumn("r2", r2)


def revenue_trend_fit(processed: DataFrame) -> DataFrame:
    """Straight-line fit of each category's daily revenue over the table's whole
    calendar span (days without the category's sales count as zero)."""
    bounds = processed.agg(F.min("sale_date").alias("_d0"), F.max("sale_date").alias("_d1"))
    daily = daily_revenue(processed, "category").crossJoin(F.broadcast(bounds))
    x = F.datediff("sale_date", "_d0").cast("decimal(10,0)")
    stats = daily.groupBy("category").agg(
        (F.first(F.datediff("_d1", "_d0")) + 1).alias("n"),
        F.sum("revenue").alias("sy"),
        F.sum(x * F.col("revenue")).alias("sxy"),
        F.sum(F.col("revenue") * F.col("revenue")).alias("syy"),
    )
    return _line_fit(stats).select(
        "category", F.col("n").cast("int").alias("days"), "slope_per_day", "intercept", "r2"
    )


def daily_revenue_forecast(
    processed: DataFrame, horizon: int = 28, history_days: int | None = None, as_of: date | None = None
) -> DataFrame:
    """Forecast of daily revenue per (category, region) for `horizon` days.

    Model per series, fitted on all days from the first to the last sale date (or on the
    last `history_days` of them, up to as_of): a least-squares linear trend plus a
    day-of-week effect, the mean residual of each weekday over the history. Forecasts are
    clipped at zero. The sales are read once, for the revenue of each series and day;
    everything else comes from that. The only fixed-size side tables are the seven
    weekdays and the horizon's dates.
    """
    if int(horizon) < 1 or (history_days is not None and int(history_days) < 7):
        raise ValueError("horizon must be >= 1 and history_days >= 7")
    sales = processed if as_of is None else processed.where(F.col("sale_date") <= F.lit(as_of))
    daily = sales.groupBy("category", "region", "sale_date").agg(F.sum("total_amount").cast("decimal(28,2)").alias("revenue"))
    last = F.max("sale_date") if as_of is None else F.lit(as_of)
    first = F.min("sale_date") if history_days is None else F.date_sub(last, int(history_days) - 1)
    end = daily.agg(last.alias("_end"), first.alias("_start")).where(F.col("_end").isNotNull() & F.col("_start").isNotNull())
    hist = (
        daily.crossJoin(F.broadcast(end))
        .where(F.col("sale_date") >= F.col("_start"))
        .withColumn("_x", F.datediff("sale_date", "_start"))
        .withColumn("_wd", F.dayofweek("sale_date"))
    )
    stats = hist.groupBy("category", "region").agg(
        F.first(F.datediff("_end", "_start") + 1).alias("n"),
        F.sum("revenue").alias("sy"),
        F.sum(F.col("_x").cast("decimal(10,0)") * F.col("revenue")).alias("sxy"),
        F.sum(F.col("revenue") * F.col("revenue")).alias("syy"),
    )
    fit = _line_fit(stats).select("category", "region", F.coalesce("slope_per_day", F.lit(0.0)).alias("slope"), "intercept")
    # Per weekday over the history: how many days, and the sum of their offsets.
    hist_days = end.select("_start", F.explode(F.sequence(F.lit(0), F.datediff("_end", "_start"))).alias("_x")).select(
        "_x", F.dayofweek(F.date_add("_start", F.col("_x"))).alias("_wd")
    )
    weekdays = hist_days.groupBy("_wd").agg(F.count(F.lit(1)).alias("_days"), F.sum("_x").alias("_sum_x"))
    y_by_wd = hist.groupBy("category", "region", "_wd").agg(F.sum("revenue").cast("double").alias("_sum_y"))
    effect = (
        fit.crossJoin(F.broadcast(weekdays))
        .join(y_by_wd, ["category", "region", "_wd"], "left")
        .select(
            "category",
            "region",
            "_wd",
            (
                (F.coalesce("_sum_y", F.lit(0.0)) - (F.col("_days") * F.col("intercept") + F.col("slope") * F.col("_sum_x")))
                / F.col("_days")
            ).alias("_effect"),
        )
    )
    future = end.select(
        F.explode(F.sequence(F.date_add("_end", 1), F.date_add("_end", int(horizon)))).alias("forecast_date"), "_start"
    ).select("forecast_date", F.datediff("forecast_date", "_start").alias("_x"), F.dayofweek("forecast_date").alias("_wd"))
    return (
        fit.crossJoin(F.broadcast(future))
        .join(effect, ["category", "region", "_wd"], "left")
        .select(
            "category",
            "region",
            "forecast_date",
            F.greatest(
                F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("_x") + F.coalesce("_effect", F.lit(0.0))
            ).alias("forecast_revenue"),
            F.col("slope").alias("trend_per_day"),
            F.coalesce("_effect", F.lit(0.0)).alias("weekday_effect"),
        )
    )




def monthly_category_revenue(processed: DataFrame) -> DataFrame:
    """Revenue, sales and units per calendar month and category, with the
    growth over the category's previous calendar month.

    growth = revenue / previous month's revenue - 1, NULL when the category
    had no sales in the previous month. The lag runs per category over at most
    one row per month.
    """
    from pyspark.sql.window import Window

    monthly = processed.groupBy(F.trunc("sale_date", "month").alias("month"), "category").agg(
        F.sum("total_amount").cast("decimal(28,2)").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )
    prev = Window.partitionBy("category").orderBy("month")
    return (
        monthly.withColumn("_prev_month", F.lag("month").over(prev))
        .withColumn("_prev_revenue", F.lag("revenue").over(prev))
        .select(
            "month", "category", "revenue", "transaction_count", "total_quantity",
            F.when(
                (F.col("_prev_month") == F.add_months("month", -1)) & (F.col("_prev_revenue") != 0),
                F.col("revenue").cast("double") / F.col("_prev_revenue").cast("double") - 1,
            ).alias("growth"),
        )
    )
