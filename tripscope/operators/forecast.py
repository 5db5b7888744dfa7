"""Monthly trip volume forecast from the monthly history.

Each series (bike-share, ride-hail) is modelled as a straight-line trend
over the month index times a seasonal factor per calendar month:

* ``trend(t) = intercept + slope * t`` fitted by least squares with
  Spark's ``regr_slope`` and ``regr_intercept`` aggregates, where ``t`` is
  ``year * 12 + month - 1``;
* ``factor(m)`` is the mean of ``trips / trend(t)`` over the history
  months with calendar month ``m`` (1.0 when the month was never seen);
* the forecast of a future month is ``trend(t) * factor(m)``.

The fit covers an explicit range of months, so that stray records (for
example of a mistyped year) do not bend the trend; what lies outside is
counted in the result.  Every month inside the range counts, however small.
All inputs are monthly aggregates, so their size follows the
calendar; the small joins below are between such aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORECAST_COLUMNS = [
    "series",
    "year",
    "month",
    "horizon",
    "forecast_trips",
    "trend_trips",
    "seasonal_factor",
    "history_months",
    "outside_months",
    "outside_trips",
]


def monthly_series(facts: DataFrame, series: str) -> DataFrame:
    """Trips per (year, month) of one series, tagged with its name."""
    return facts.groupBy("year", "month").agg(F.sum("trips").cast("long").alias("trips")).select(
        F.lit(series).alias("series"), "year", "month", "trips"
    )


def forecast_monthly_volume(
    history: DataFrame, first: tuple[int, int], last: tuple[int, int], horizon: int = 6
) -> DataFrame:
    """Forecast ``horizon`` months after each series' last month in the range.

    ``history`` has columns series, year, month, trips (one row per month);
    ``first`` and ``last`` are the (year, month) that bound the fit.
    ``outside_months`` and ``outside_trips`` tell what lies outside; rows
    without a month count there too.
    """
    t = F.col("year") * 12 + F.col("month") - 1
    inside = F.coalesce(t.between(first[0] * 12 + first[1] - 1, last[0] * 12 + last[1] - 1), F.lit(False))
    indexed = history.withColumn("t", t).withColumn("_inside", inside)
    outside = indexed.groupBy("series").agg(
        F.count_if(~F.col("_inside")).cast("int").alias("outside_months"),
        F.coalesce(F.sum(F.when(~F.col("_inside"), F.col("trips"))), F.lit(0)).alias("outside_trips"),
    )
    dense = indexed.filter("_inside")
    fits = dense.groupBy("series").agg(
        F.regr_slope("trips", "t").alias("slope"),
        F.regr_intercept("trips", "t").alias("intercept"),
        F.max("t").alias("last_t"),
        F.count(F.lit(1)).cast("int").alias("history_months"),
        F.avg("trips").alias("_mean"),
    )
    # A one-month history has no slope: the trend is then flat at its mean.
    fits = fits.select(
        "series",
        F.coalesce("slope", F.lit(0.0)).alias("slope"),
        F.coalesce("intercept", F.col("_mean")).alias("intercept"),
        "last_t",
        "history_months",
    )
    trend_at = F.col("intercept") + F.col("slope") * F.col("t")
    ratios = (
        dense.join(fits, "series")
        .withColumn("_ratio", F.try_divide(F.col("trips"), trend_at))
        .groupBy("series", "month")
        .agg(F.avg("_ratio").alias("seasonal_factor"))
    )
    future = fits.select(
        "series",
        "slope",
        "intercept",
        "history_months",
        "last_t",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"),
    ).withColumn("t", F.col("last_t") + F.col("horizon"))
    future = future.withColumns(
        {"year": F.floor(F.col("t") / 12).cast("int"), "month": (F.pmod(F.col("t"), F.lit(12)) + 1).cast("int")}
    )
    joined = future.join(ratios, ["series", "month"], "left").join(outside, "series")
    trend = F.col("intercept") + F.col("slope") * F.col("t")
    factor = F.coalesce(F.col("seasonal_factor"), F.lit(1.0))
    return joined.select(
        "series",
        "year",
        "month",
        F.col("horizon").cast("int").alias("horizon"),
        F.greatest(F.round(trend * factor), F.lit(0.0)).cast("long").alias("forecast_trips"),
        trend.alias("trend_trips"),
        factor.alias("seasonal_factor"),
        "history_months",
        "outside_months",
        "outside_trips",
    ).orderBy("series", "year", "month")
