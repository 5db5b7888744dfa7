"""Trend reports: trip volume and duration per year, month and hour band.

Every report is computed from *trip facts*: rows carrying calendar parts
and additive measures (trips, duration sum, duration count, duration
maximum).  A single trip is a fact with ``trips = 1``; a row of an hourly
summary is a fact too, so the same code reports directly from trips or
rolls up from a stored summary, with identical results.

Reports group by period, which bounds their size by the calendar; the
period-over-period change is then a window over those few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.calendar import (
    band_start_hour,
    duration_minutes,
    indexed_hour_band,
    plain_hour_band,
)
from tripscope.functions.change import percent_change, previous_value
from tripscope.schemas import STUDY_YEAR_DIVISORS

FACT_COLUMNS = ["year", "month", "day", "hour", "trips", "dur_sum", "dur_count", "dur_max"]


# ------------------------------------------------------------------ windows, order

def add_previous_period(report: DataFrame, value: str, order_by: list, name: str | None = None) -> DataFrame:
    """Adds the previous row's ``value`` over the whole report in ``order_by`` order."""
    return report.withColumn(name or f"previous_{value}", previous_value(value, order_by))


def add_percent_change(report: DataFrame, value: str, order_by: list, name: str) -> DataFrame:
    """Adds ``name``: percent change of ``value`` from the previous row (NULL on the first)."""
    return report.withColumn(name, percent_change(value, order_by))


def sort_report(report: DataFrame, keys: list) -> DataFrame:
    """The report sorted ascending by its period keys, NULLs first."""
    return report.orderBy(*[F.col(k).asc_nulls_first() if isinstance(k, str) else k for k in keys])


# ------------------------------------------------------------------ facts

def _calendar(ts: Column) -> list[Column]:
    return [
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
    ]


def bike_trip_facts(trips: DataFrame) -> DataFrame:
    """One fact per clean bike trip, calendar parts of its start."""
    start = F.col("start_time")
    minutes = duration_minutes(start, F.col("end_time"))
    return trips.filter(start.isNotNull()).select(
        *_calendar(start),
        F.lit(1).cast("long").alias("trips"),
        minutes.alias("dur_sum"),
        F.when(minutes.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dur_count"),
        minutes.alias("dur_max"),
    )


def ride_trip_facts(enriched: DataFrame) -> DataFrame:
    """One fact per enriched ride with a pickup time."""
    minutes = F.col("duration_min")
    return enriched.filter(F.col("pickup_datetime").isNotNull()).select(
        "year",
        "month",
        "day",
        "hour",
        F.lit(1).cast("long").alias("trips"),
        minutes.alias("dur_sum"),
        F.when(minutes.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dur_count"),
        minutes.alias("dur_max"),
    )


def bike_summary_facts(summary: DataFrame) -> DataFrame:
    """Facts from the bike hourly summary (trip_date, hour, trips, duration sum and max)."""
    d = F.col("trip_date")
    return summary.select(
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        "hour",
        F.col("trips").cast("long").alias("trips"),
        F.col("duration_min_sum").alias("dur_sum"),
        F.col("trips").cast("long").alias("dur_count"),
        F.col("duration_min_max").alias("dur_max"),
    )


def ride_summary_facts(summary: DataFrame) -> DataFrame:
    """Facts from the ride hourly summary, groups with a pickup date only."""
    d = F.col("trip_date")
    return summary.filter(d.isNotNull()).select(
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        "hour",
        F.col("rows").cast("long").alias("trips"),
        F.col("duration_sum").alias("dur_sum"),
        F.col("duration_count").cast("long").alias("dur_count"),
        F.col("duration_max").alias("dur_max"),
    )


# ------------------------------------------------------------------ bands

def _band_of(style: str) -> Column:
    hour = F.col("hour")
    return indexed_hour_band(hour) if style == "indexed" else plain_hour_band(hour)


def _band_order(style: str) -> list:
    # Numbered labels sort in time order; plain ones sort by their start hour.
    return ["hour_band"] if style == "indexed" else [band_start_hour(F.col("hour_band"))]


# ------------------------------------------------------------------ volume

def yearly_trip_rates(counts: DataFrame, divisors: dict[int, tuple[int, int]] | None = None) -> DataFrame:
    """Floored monthly and daily averages from per-year (months, days) divisors.

    A year without a divisor gets NULL averages.
    """
    divisors = STUDY_YEAR_DIVISORS if divisors is None else divisors
    months = F.create_map(*[x for y, (m, _) in divisors.items() for x in (F.lit(y), F.lit(m))])
    days = F.create_map(*[x for y, (_, d) in divisors.items() for x in (F.lit(y), F.lit(d))])
    trips = F.col("trips")
    return counts.withColumns(
        {
            "avg_monthly_trips": F.floor(F.try_divide(trips, F.try_element_at(months, F.col("year")))),
            "avg_daily_trips": F.floor(F.try_divide(trips, F.try_element_at(days, F.col("year")))),
        }
    )


def volume_trend_yearly(facts: DataFrame, divisors: dict[int, tuple[int, int]] | None = None) -> DataFrame:
    """Trips per year, floored monthly and daily averages, and their yearly change."""
    counts = facts.groupBy("year").agg(F.sum("trips").cast("long").alias("trips"))
    rated = yearly_trip_rates(counts, divisors)
    return rated.select(
        "year",
        "trips",
        "avg_monthly_trips",
        "avg_daily_trips",
        percent_change("avg_monthly_trips", ["year"]).alias("monthly_change_pct"),
        percent_change("avg_daily_trips", ["year"]).alias("daily_change_pct"),
    ).orderBy("year")


def monthly_trip_rates(facts: DataFrame) -> DataFrame:
    """Trips per (year, month) and their daily average over the latest day seen."""
    counts = facts.groupBy("year", "month").agg(
        F.sum("trips").cast("long").alias("trips"), F.max("day").alias("_last_day")
    )
    return counts.select(
        "year", "month", "trips", F.floor(F.try_divide(F.col("trips"), F.col("_last_day"))).alias("avg_daily_trips")
    )


def volume_trend_monthly(facts: DataFrame) -> DataFrame:
    """Trips per month, floored daily average and its month-over-month change."""
    rated = monthly_trip_rates(facts)
    return rated.select(
        "year",
        "month",
        "trips",
        "avg_daily_trips",
        percent_change("avg_daily_trips", ["year", "month"]).alias("change_pct"),
    ).orderBy("year", "month")


def hour_band_trip_rates(facts: DataFrame, style: str = "indexed") -> DataFrame:
    """Trips per three-hour band, all days pooled, and the band total over 3."""
    counts = facts.groupBy(_band_of(style).alias("hour_band")).agg(F.sum("trips").cast("long").alias("trips"))
    return counts.withColumn("avg_hourly_trips", F.floor(F.col("trips") / 3))


def volume_trend_hour_band(facts: DataFrame, style: str = "indexed") -> DataFrame:
    """Trips per band, hourly average and its band-over-band change (no wrap at midnight)."""
    order = _band_order(style)
    rated = hour_band_trip_rates(facts, style)
    return rated.select(
        "hour_band",
        "trips",
        "avg_hourly_trips",
        percent_change("avg_hourly_trips", order).alias("change_pct"),
    ).orderBy(*order)


def yearly_trip_rates_calendar(facts: DataFrame) -> DataFrame:
    """Trips per year with averages over the months and days the data spans.

    The span runs from the first day of the earliest trip's month to the
    last day of the latest trip's month; each year's months and days are
    those of the span inside it.  The span comes from a window over the
    per-year rows, so no join is needed.
    """
    yearly = facts.groupBy("year").agg(
        F.sum("trips").cast("long").alias("trips"),
        F.min(F.make_date("year", "month", F.lit(1))).alias("_first"),
        F.max(F.make_date("year", "month", F.lit(1))).alias("_last"),
    )
    whole = Window.partitionBy()
    span_start = F.min("_first").over(whole)
    span_end = F.last_day(F.max("_last").over(whole))
    year_start = F.make_date("year", F.lit(1), F.lit(1))
    year_end = F.make_date("year", F.lit(12), F.lit(31))
    bounded = yearly.select(
        "year",
        "trips",
        F.greatest(year_start, span_start).alias("_from"),
        F.least(year_end, span_end).alias("_to"),
    )
    months = (
        (F.year("_to") * 12 + F.month("_to")) - (F.year("_from") * 12 + F.month("_from")) + 1
    ).cast("int")
    days = (F.datediff("_to", "_from") + 1).cast("int")
    return bounded.select(
        "year",
        "trips",
        months.alias("months"),
        days.alias("days"),
        F.floor(F.try_divide(F.col("trips"), months)).alias("avg_monthly_trips"),
        F.floor(F.try_divide(F.col("trips"), days)).alias("avg_daily_trips"),
    ).orderBy("year")


def yearly_trip_rates_active_months(facts: DataFrame) -> DataFrame:
    """Trips per year averaged over the calendar months that have trips.

    ``active_months`` counts the months of the year with at least one trip
    and ``active_days`` adds up those months' lengths, so a stray record in
    an otherwise empty year does not stretch the other years' divisors.
    The yearly change of both floored averages follows the usual rule.
    """
    monthly = facts.groupBy("year", "month").agg(F.sum("trips").cast("long").alias("trips"))
    month_days = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    yearly = monthly.groupBy("year").agg(
        F.sum("trips").cast("long").alias("trips"),
        F.count(F.lit(1)).cast("int").alias("active_months"),
        F.sum(month_days).cast("int").alias("active_days"),
    )
    rated = yearly.withColumns(
        {
            "avg_monthly_trips": F.floor(F.col("trips") / F.col("active_months")),
            "avg_daily_trips": F.floor(F.col("trips") / F.col("active_days")),
        }
    )
    return rated.select(
        "year",
        "trips",
        "active_months",
        "active_days",
        "avg_monthly_trips",
        "avg_daily_trips",
        percent_change("avg_monthly_trips", ["year"]).alias("monthly_change_pct"),
        percent_change("avg_daily_trips", ["year"]).alias("daily_change_pct"),
    ).orderBy("year")


# ------------------------------------------------------------------ duration

def duration_stats(facts: DataFrame, keys: list) -> DataFrame:
    """Trips, mean and maximum of floored minutes per group of ``keys``.

    The mean is the exact integer sum over the count of known durations,
    NULL when none is known.
    """
    return facts.groupBy(*keys).agg(
        F.sum("trips").cast("long").alias("trips"),
        F.try_divide(F.sum("dur_sum"), F.sum("dur_count")).cast("double").alias("avg_duration_min"),
        F.max("dur_max").cast("long").alias("max_duration_min"),
    )


def duration_trend(facts: DataFrame, period: str, style: str = "indexed") -> DataFrame:
    """Duration statistics per ``period`` ('yearly', 'monthly' or 'hour_band') with change of the mean."""
    if period == "yearly":
        keys, order = ["year"], ["year"]
    elif period == "monthly":
        keys, order = ["year", "month"], ["year", "month"]
    elif period == "hour_band":
        keys, order = [_band_of(style).alias("hour_band")], _band_order(style)
    else:
        raise ValueError(f"unknown period {period!r}")
    stats = duration_stats(facts, keys)
    key_names = ["hour_band"] if period == "hour_band" else keys
    return stats.select(
        *key_names,
        "trips",
        "avg_duration_min",
        "max_duration_min",
        percent_change("avg_duration_min", order).alias("change_pct"),
    ).orderBy(*order)


# ------------------------------------------------------------------ suites

VOLUME_REPORT_COLUMNS = {
    "report": "string",
    "year": "int",
    "month": "int",
    "hour_band": "string",
    "trips": "bigint",
    "avg_monthly_trips": "bigint",
    "avg_daily_trips": "bigint",
    "avg_hourly_trips": "bigint",
    "monthly_change_pct": "double",
    "daily_change_pct": "double",
    "hourly_change_pct": "double",
}

DURATION_REPORT_COLUMNS = {
    "report": "string",
    "year": "int",
    "month": "int",
    "hour_band": "string",
    "trips": "bigint",
    "avg_duration_min": "double",
    "max_duration_min": "bigint",
    "change_pct": "double",
}


def stack_reports(reports: dict[str, DataFrame], columns: dict[str, str]) -> DataFrame:
    """Several reports as one table tagged by ``report``; absent columns are NULL."""
    out = None
    for name, report in reports.items():
        part = report.select(
            *[
                (F.lit(name) if c == "report" else F.col(c) if c in report.columns else F.lit(None))
                .cast(t)
                .alias(c)
                for c, t in columns.items()
            ]
        )
        out = part if out is None else out.unionByName(part)
    return out


def volume_reports(facts: DataFrame, divisors: dict[int, tuple[int, int]] | None = None) -> dict[str, DataFrame]:
    """The yearly, monthly and band volume reports, renamed for stacking."""
    return {
        "yearly": volume_trend_yearly(facts, divisors),
        "monthly": volume_trend_monthly(facts).withColumnRenamed("change_pct", "daily_change_pct"),
        "hour_band": volume_trend_hour_band(facts).withColumnRenamed("change_pct", "hourly_change_pct"),
    }


def duration_reports(facts: DataFrame) -> dict[str, DataFrame]:
    """The yearly, monthly and band duration reports."""
    return {
        "yearly": duration_trend(facts, "yearly"),
        "monthly": duration_trend(facts, "monthly"),
        "hour_band": duration_trend(facts, "hour_band"),
    }


REPORT_ORDER = {"yearly": ["year"], "monthly": ["year", "month"], "hour_band": ["hour_band"]}


def preview_rows(df: DataFrame, n: int, order_by: list) -> DataFrame:
    """The first ``n`` rows in a repeatable order (ascending, NULLs first).

    Spark plans this as a per-task top-``n`` followed by one merge, so no
    task sorts the whole table.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]).limit(n)
