"""Ride enrichment: duration, calendar parts, company and total fee.

Enrichment is a single projection over the ride history; it filters no
rows, so every delivered record (repeats and NULL pickups included) keeps
exactly one enriched row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.calendar import calendar_parts, duration_minutes, plain_hour_band
from tripscope.functions.rides import company_of, total_fee
from tripscope.schemas import ENRICHED_RIDE_COLUMNS

# Administrative and consumed ride columns that enrichment removes.
UNUSED_RIDE_COLUMNS = [
    "hvfhs_license_num",
    "dispatching_base_num",
    "originating_base_num",
    "request_datetime",
    "on_scene_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
    "driver_pay",
    "access_a_ride_flag",
    "wav_request_flag",
    "wav_match_flag",
]


def drop_unused_columns(rides: DataFrame, keep_shared_flag: bool = True) -> DataFrame:
    """Remove administrative and consumed columns; absent names are ignored."""
    names = list(UNUSED_RIDE_COLUMNS)
    if not keep_shared_flag:
        names.append("shared_request_flag")
    return rides.drop(*names)


def enrich_ride_trips(rides: DataFrame, keep_shared_flag: bool = True, zone: str | None = None) -> DataFrame:
    """Enriched rides with the columns of ``ENRICHED_RIDE_COLUMNS``.

    ``duration_min`` floors the wall-clock minutes between pickup and
    dropoff, each cut to whole seconds (negative allowed, NULL if a time is
    NULL).  Calendar parts come from the pickup.  ``company`` maps exact
    licence codes; ``total_fee`` adds the fee parts with NULL as 0.  With
    ``zone`` the duration is true elapsed time of local times in ``zone``.
    """
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    derived = {
        "duration_min": duration_minutes(pickup, dropoff, zone),
        **calendar_parts(pickup),
        "company": company_of(F.col("hvfhs_license_num")),
        "total_fee": total_fee(),
    }
    enriched = rides.select(
        "pickup_datetime",
        "trip_miles",
        "shared_request_flag",
        "shared_match_flag",
        *[expr.alias(name) for name, expr in derived.items()],
    ).select(*ENRICHED_RIDE_COLUMNS)
    if not keep_shared_flag:
        enriched = enriched.drop("shared_request_flag")
    return enriched


def add_hour_band(rides: DataFrame) -> DataFrame:
    """Plain three-hour band of the pickup hour; a NULL hour gives '21-24'."""
    return rides.withColumn("hour_band", plain_hour_band(F.col("hour")))


def elapsed_minutes_zoned(rides: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """Pickup, dropoff and true elapsed minutes of local times in ``zone``."""
    return rides.select(
        "pickup_datetime",
        "dropoff_datetime",
        duration_minutes(F.col("pickup_datetime"), F.col("dropoff_datetime"), zone).alias("elapsed_min"),
    )


def table_shape(df: DataFrame) -> DataFrame:
    """One row: row count, column count and the schema as text."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows",
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.lit(df.schema.simpleString()).alias("schema"),
    )
