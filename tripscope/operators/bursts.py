"""Runs of trips that start in one area in quick succession."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.operators.running import area_coordinate


def join_runs(runs: DataFrame, keys: list[str], slices: list[str], gap: str) -> DataFrame:
    """Merge runs of the same ``keys`` and ``slices`` that begin at most ``gap`` after the one before ends.

    Runs hold ``burst_start``, ``burst_end`` and ``trips`` and do not overlap.
    """
    in_order = Window.partitionBy(*keys, *slices).orderBy("burst_start")
    begins = F.coalesce(F.col("burst_start") > F.lag("burst_end").over(in_order) + F.expr(f"INTERVAL {gap}"), F.lit(True))
    numbered = runs.withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(in_order))
    return (
        numbered.groupBy(*keys, *slices, "_run")
        .agg(F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("trips").alias("trips"))
        .drop("_run")
    )


def demand_bursts(trips: DataFrame, gap: str = "5 MINUTES") -> DataFrame:
    """Longest runs of trip starts per area, each at most ``gap`` after the one before.

    Runs are found within each date first.  Only the first and last run of a
    date can go on in another date, so only these are then merged along the
    area's whole history.
    """
    keys = ["area_lat", "area_lng"]
    starts = trips.filter("start_lat IS NOT NULL AND start_lng IS NOT NULL").select(
        area_coordinate(F.col("start_lat")).alias("area_lat"), area_coordinate(F.col("start_lng")).alias("area_lng"), "start_time"
    )
    moments = starts.groupBy(*keys, F.col("start_time").alias("burst_start")).agg(F.count("*").alias("trips"))
    daily = join_runs(
        moments.withColumns({"burst_end": F.col("burst_start"), "_date": F.to_date("burst_start")}), keys, ["_date"], gap
    )
    date = Window.partitionBy(*keys, "_date")
    at_border = (F.col("burst_start") == F.min("burst_start").over(date)) | (F.col("burst_end") == F.max("burst_end").over(date))
    marked = daily.withColumn("_at_border", at_border)
    columns = [*keys, "burst_start", "burst_end", "trips"]
    merged = join_runs(marked.filter("_at_border").select(*columns), keys, [], gap)
    return marked.filter("NOT _at_border").select(*columns).union(merged.select(*columns))
