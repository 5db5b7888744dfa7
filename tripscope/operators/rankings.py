"""Top-k rankings of trip locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_start_points(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest exact (start_lat, start_lng) pairs, rank 1 the busiest.

    Ties are ordered by start_lat, then start_lng.  The counts are a
    partial-then-final aggregation; the top ``k`` is taken per task and
    merged, so only ``k`` rows per task ever reach the final step.
    """
    located = trips.filter(F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull())
    counts = located.groupBy("start_lat", "start_lng").agg(F.count(F.lit(1)).alias("trips"))
    order = [F.col("trips").desc(), F.col("start_lat").asc(), F.col("start_lng").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "start_lat",
        "start_lng",
        "trips",
    )


def top_zones_per_month(rides: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones of each pickup month, ties by smaller zone id.

    Rides are counted per (year, month, zone) first; the ranking window
    then partitions the aggregated rows by month, so a busy zone is already
    a single row when it is ranked.
    """
    pickup = F.col("pickup_datetime")
    counts = (
        rides.filter(pickup.isNotNull())
        .select(F.year(pickup).alias("year"), F.month(pickup).alias("month"), "pulocationid")
        .groupBy("year", "month", "pulocationid")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    w = Window.partitionBy("year", "month").orderBy(F.col("trips").desc(), F.col("pulocationid").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("year", "month", "rank", "pulocationid", "trips")
