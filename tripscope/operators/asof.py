"""For each ride, the last time before it that a car became free in its zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.calendar import duration_seconds


def last_before(moments: DataFrame, events: DataFrame, key: str, at: str, name: str) -> DataFrame:
    """``moments`` with ``name``: the latest event of the same ``key`` strictly before ``at``.

    Both tables hold ``key`` and ``at``; the moments should be distinct.  A
    busy key is cut into dates.  Each date first receives the last event of
    the dates before it, so every date is searched on its own, and only one
    row per key and date is ever passed along a key's whole history.
    """
    date = F.to_date(at).alias("_date")
    last = F.max(name).alias(name)
    marked = moments.select(key, at, date, F.lit(None).cast("timestamp_ntz").alias(name), F.lit(True).alias("_asks")).union(
        events.select(key, at, date, F.col(at).alias(name), F.lit(False)).distinct()
    )
    earlier_dates = Window.partitionBy(key).orderBy("_date").rowsBetween(Window.unboundedPreceding, -1)
    dates = marked.groupBy(key, "_date").agg(last).select(key, "_date", F.max(name).over(earlier_dates).alias(name))
    carried = dates.filter(F.col(name).isNotNull()).select(key, F.col(name).alias(at), "_date", name, F.lit(False).alias("_asks"))

    # Events at the very moment asked for come behind it, so they do not count.
    so_far = Window.partitionBy(key, "_date").orderBy(at, F.desc("_asks")).rowsBetween(Window.unboundedPreceding, -1)
    found = marked.union(carried).withColumn(name, F.max(name).over(so_far))
    return found.filter("_asks").select(key, at, name)


def zone_car_gaps(rides: DataFrame) -> DataFrame:
    """Each ride with a pickup time, the last drop-off in its pickup zone before that, and the seconds between.

    Any company's ride frees a car in its drop-off zone when it ends after it
    began.  Each zone and moment is searched for once, however many rides
    begin then; the answer is joined back to the rides.
    """
    asked = rides.filter("pickup_datetime IS NOT NULL").select("pickup_datetime", "pulocationid")
    moments = asked.select(F.col("pulocationid").alias("zone"), F.col("pickup_datetime").alias("at")).distinct()
    freed = rides.filter("dropoff_datetime > pickup_datetime AND dolocationid IS NOT NULL").select(
        F.col("dolocationid").alias("zone"), F.col("dropoff_datetime").alias("at")
    )
    found = last_before(moments.filter("zone IS NOT NULL"), freed, "zone", "at", "last_dropoff")
    same = (F.col("pulocationid") == F.col("zone")) & (F.col("pickup_datetime") == F.col("at"))
    return asked.join(found, same, "left").select(
        "pickup_datetime",
        "pulocationid",
        "last_dropoff",
        duration_seconds(F.col("last_dropoff"), F.col("pickup_datetime")).alias("gap_sec"),
    )
