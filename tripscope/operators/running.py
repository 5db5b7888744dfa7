"""Running counts over time: the most at once, added up from slices of time.

A stretch of time is summed up by three values: ``net`` (how much the count
changes over it), ``peak`` (the most that the count exceeds its value at the
beginning) and ``peak_at`` (the first moment of that).  Stretches that follow
each other merge into a longer one, so moments merge into minutes and minutes
into days, and no task ever walks through more than one minute's moments or
one day's minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_stretches(stretches: DataFrame, keys: list[str], totals: list[str]) -> DataFrame:
    """One stretch per ``keys``, with the columns in ``totals`` summed."""
    earlier = Window.partitionBy(*keys).orderBy("peak_at").rowsBetween(Window.unboundedPreceding, -1)
    raised = stretches.withColumn("peak", F.coalesce(F.sum("net").over(earlier), F.lit(0)) + F.col("peak"))
    top = F.min(F.struct((-F.col("peak")).alias("below"), "peak_at"))
    merged = raised.groupBy(*keys).agg(
        F.sum("net").alias("net"), top.alias("top"), *[F.sum(name).alias(name) for name in totals]
    )
    return merged.select(*keys, "net", (-F.col("top.below")).alias("peak"), F.col("top.peak_at").alias("peak_at"), *totals)


def daily_stretches(changes: DataFrame, keys: list[str], totals: list[str]) -> DataFrame:
    """One stretch per ``keys`` and ``trip_date`` from changes ``(at, net)`` of a count.

    Changes at the same moment happen together.
    """
    moments = changes.groupBy(*keys, "at").agg(F.sum("net").alias("net"), *[F.sum(name).alias(name) for name in totals])
    stretches = moments.select(
        *keys,
        F.to_date("at").alias("trip_date"),
        (F.hour("at") * 60 + F.minute("at")).alias("_minute"),
        "net",
        F.col("net").alias("peak"),
        F.col("at").alias("peak_at"),
        *totals,
    )
    minutes = merge_stretches(stretches, [*keys, "trip_date", "_minute"], totals)
    return merge_stretches(minutes, [*keys, "trip_date"], totals)


def _change(at: Column, net: int, **totals: int) -> Column:
    return F.struct(at.alias("at"), F.lit(net).alias("net"), *[F.lit(value).alias(name) for name, value in totals.items()])


def most_under_way_daily(trips: DataFrame, keys: list[str], start: str = "start_time", end: str = "end_time") -> DataFrame:
    """Per ``keys`` and date: trips started, the most under way at once and the first moment of that.

    A trip is under way from its start to before its end.  Dates on which
    trips are under way but none starts or ends have a row too; a trip of
    many days is still counted by its two ends only.
    """
    begin, finish = F.col(start), F.col(end)
    midnights = [F.to_date(at).cast("timestamp_ntz") for at in (begin, finish)]
    # A change of nothing at midnight makes the trips under way then a candidate for the most.
    changes = F.array(
        _change(begin, 1, trips_started=1),
        _change(finish, -1, trips_started=0),
        *[_change(at, 0, trips_started=0) for at in midnights],
    )
    days = daily_stretches(trips.select(*keys, F.inline(changes)), keys, ["trips_started"])

    # One row per date is left of each group, so one task can carry the count from date to date.
    by_date = Window.partitionBy(*keys).orderBy("trip_date")
    under_way = F.coalesce(F.sum("net").over(by_date.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    carried = days.select(
        *keys,
        "trip_date",
        "trips_started",
        (under_way + F.col("peak")).alias("peak_trips"),
        F.col("peak_at").alias("peak_time"),
        (under_way + F.col("net")).alias("_left"),
        F.lead("trip_date").over(by_date).alias("_next"),
    )
    own = F.struct("trip_date", "trips_started", "peak_trips", "peak_time")
    gap = F.when(
        (F.col("_left") > 0) & (F.datediff("_next", "trip_date") > 1),
        F.sequence(F.date_add("trip_date", 1), F.date_sub("_next", 1)),
    )
    between = F.transform(
        F.coalesce(gap, F.array().cast("array<date>")),
        lambda day: F.struct(
            day.alias("trip_date"),
            F.lit(0).cast("long").alias("trips_started"),
            F.col("_left").alias("peak_trips"),
            day.cast("timestamp_ntz").alias("peak_time"),
        ),
    )
    return carried.select(*keys, F.inline(F.concat(F.array(own), between))).filter("peak_trips > 0")


def area_coordinate(coordinate: Column) -> Column:
    """A coordinate rounded to two decimals, halves away from zero as they are written."""
    return F.round(coordinate, 2)


def area_balance_daily(trips: DataFrame) -> DataFrame:
    """Per area and date: bikes leaving and arriving, and how many must stand ready at midnight.

    ``bikes_needed`` is the largest excess of departures over arrivals since
    midnight.  An end of a trip without coordinates is left out.
    """

    def stop(side: str, net: int) -> Column:
        return F.struct(
            area_coordinate(F.col(f"{side}_lat")).alias("area_lat"),
            area_coordinate(F.col(f"{side}_lng")).alias("area_lng"),
            F.col(f"{side}_time").alias("at"),
            F.lit(net).alias("net"),
            F.lit(int(net > 0)).alias("departures"),
            F.lit(int(net < 0)).alias("arrivals"),
        )

    stops = trips.select(F.inline(F.array(stop("start", 1), stop("end", -1)))).filter("area_lat IS NOT NULL AND area_lng IS NOT NULL")
    days = daily_stretches(stops, ["area_lat", "area_lng"], ["departures", "arrivals"])
    return days.select(
        "area_lat",
        "area_lng",
        "trip_date",
        "departures",
        "arrivals",
        (-F.col("net")).alias("net_bikes"),
        F.greatest("peak", F.lit(0).cast("long")).alias("bikes_needed"),
    )
