"""Bike-share against ride-hail: volume and duration side by side.

Both sides are aggregated on their own and then combined by a union and a
second small aggregation, so no join of trip tables ever happens and a
period missing on one side simply counts 0 there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.calendar import plain_hour_band
from tripscope.schemas import PLAIN_HOUR_BANDS


def _side(facts: DataFrame, side: str) -> DataFrame:
    is_bike = F.lit(side == "bike")
    return facts.select(
        "year",
        "month",
        "hour",
        F.when(is_bike, F.col("trips")).otherwise(F.lit(0)).cast("long").alias("bike_trips"),
        F.when(~is_bike, F.col("trips")).otherwise(F.lit(0)).cast("long").alias("ride_trips"),
        F.when(is_bike, F.col("dur_sum")).alias("bike_dur_sum"),
        F.when(is_bike, F.col("dur_count")).otherwise(F.lit(0)).cast("long").alias("bike_dur_count"),
        F.when(~is_bike, F.col("dur_sum")).alias("ride_dur_sum"),
        F.when(~is_bike, F.col("dur_count")).otherwise(F.lit(0)).cast("long").alias("ride_dur_count"),
    )


def _both(bike_facts: DataFrame, ride_facts: DataFrame) -> DataFrame:
    return _side(bike_facts, "bike").unionByName(_side(ride_facts, "ride"))


def monthly_volume_comparison(bike_facts: DataFrame, ride_facts: DataFrame) -> DataFrame:
    """Per (year, month) on either side: both trip counts and the bike share in percent."""
    counts = _both(bike_facts, ride_facts).groupBy("year", "month").agg(
        F.sum("bike_trips").cast("long").alias("bike_trip_count"),
        F.sum("ride_trips").cast("long").alias("ride_trip_count"),
    )
    total = F.col("bike_trip_count") + F.col("ride_trip_count")
    return counts.withColumn(
        "bike_share_pct", F.try_divide(F.col("bike_trip_count"), total) * 100
    ).orderBy("year", "month")


def hour_band_volume_comparison(bike_facts: DataFrame, ride_facts: DataFrame) -> DataFrame:
    """Exactly eight rows, one per plain three-hour band, with both trip counts.

    One global aggregate of conditional sums (always a single row) is
    unpivoted into the eight bands, so empty bands show 0 without a join.
    """
    both = _both(bike_facts, ride_facts).filter(F.col("hour").isNotNull())
    band = plain_hour_band(F.col("hour"))
    sums = []
    for i, label in enumerate(PLAIN_HOUR_BANDS):
        hit = band == F.lit(label)
        sums.append(F.sum(F.when(hit, F.col("bike_trips")).otherwise(F.lit(0))).alias(f"b{i}"))
        sums.append(F.sum(F.when(hit, F.col("ride_trips")).otherwise(F.lit(0))).alias(f"r{i}"))
    one_row = both.agg(*sums)
    stacked = one_row.select(
        F.stack(
            F.lit(len(PLAIN_HOUR_BANDS)),
            *[
                x
                for i, label in enumerate(PLAIN_HOUR_BANDS)
                for x in (F.lit(label), F.col(f"b{i}"), F.col(f"r{i}"))
            ],
        ).alias("hour_band", "bike_trip_count", "ride_trip_count")
    )
    return stacked.select(
        "hour_band",
        F.coalesce(F.col("bike_trip_count"), F.lit(0)).cast("long").alias("bike_trip_count"),
        F.coalesce(F.col("ride_trip_count"), F.lit(0)).cast("long").alias("ride_trip_count"),
    )


def monthly_duration_comparison(bike_facts: DataFrame, ride_facts: DataFrame) -> DataFrame:
    """Per (year, month): trip counts and mean minutes of both sides and their ratio.

    Ride facts without a known duration are left out of the ride side.
    """
    ride_known = ride_facts.filter(F.col("dur_count") > 0)
    sums = _both(bike_facts, ride_known).groupBy("year", "month").agg(
        F.sum("bike_trips").cast("long").alias("bike_trip_count"),
        F.sum("ride_trips").cast("long").alias("ride_trip_count"),
        F.try_divide(F.sum("bike_dur_sum"), F.sum("bike_dur_count")).cast("double").alias("bike_avg_min"),
        F.try_divide(F.sum("ride_dur_sum"), F.sum("ride_dur_count")).cast("double").alias("ride_avg_min"),
    )
    return sums.withColumn(
        "ratio", F.try_divide(F.col("bike_avg_min"), F.col("ride_avg_min"))
    ).orderBy("year", "month")
