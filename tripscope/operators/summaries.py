"""Compact hourly summaries from which every profile and report rolls up.

A summary's size follows the calendar (at most 8,784 hours a year times a
few companies and flags), not the number of trips.  Report suites build
it once with a partial-then-final aggregation, store it, and roll all
their reports up from the stored copy instead of rescanning the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.calendar import duration_minutes


def bike_hourly_summary(trips: DataFrame) -> DataFrame:
    """Per (trip_date, hour) of start: trips, sum and maximum of floored minutes."""
    start = F.col("start_time")
    staged = trips.select(
        F.to_date(start).alias("trip_date"),
        F.hour(start).alias("hour"),
        duration_minutes(start, F.col("end_time")).alias("duration_min"),
    )
    return staged.groupBy("trip_date", "hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("duration_min").alias("duration_min_sum"),
        F.max("duration_min").alias("duration_min_max"),
    )


def ride_hourly_summary(enriched: DataFrame) -> DataFrame:
    """Per (trip_date, hour, company, shared_request_flag): rows, duration and fee totals."""
    return enriched.groupBy("trip_date", "hour", "company", "shared_request_flag").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("duration_min").alias("duration_count"),
        F.sum("duration_min").alias("duration_sum"),
        F.max("duration_min").alias("duration_max"),
        F.sum("total_fee").alias("fee_sum"),
    )
