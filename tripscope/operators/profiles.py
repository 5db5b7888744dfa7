"""Count profiles of bike and ride trips.

Every profile is a grouped count, which Spark runs as a partial
aggregation in each task followed by a small final one; a key holding a
large share of all rows is combined inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.calendar import period_keys, plain_hour_band
from tripscope.operators.enrichment import add_hour_band, table_shape
from tripscope.schemas import TOTAL_RECORDS_LABEL


def count_by(df: DataFrame, keys: list[str], counted: str | None = None, name: str = "trips") -> DataFrame:
    """Rows per distinct key (NULL a key of its own).

    With ``counted`` only rows where that column is not NULL are counted,
    so a group whose ``counted`` values are all NULL shows 0.
    """
    measure = F.count(F.col(counted)) if counted else F.count(F.lit(1))
    return df.groupBy(*keys).agg(measure.alias(name))


# ---------------------------------------------------------------- bike

BIKE_PROFILE_KEYS = {
    "year": "year_key",
    "month": "month_key",
    "year_month": "year_month_key",
    "hour": "hour_key",
}


def add_period_keys(trips: DataFrame, ts: str = "start_time") -> DataFrame:
    """Zero-padded text keys yyyy, MM, yyyy-MM and HH of ``ts``."""
    return trips.withColumns(period_keys(F.col(ts)))


def bike_count_total(trips: DataFrame) -> DataFrame:
    """Exactly one row: the total label and the number of trips (0 when none)."""
    return trips.agg(F.count(F.lit(1)).alias("trips")).select(
        F.lit(TOTAL_RECORDS_LABEL).alias("label"), "trips"
    )


def bike_count_by_key(trips: DataFrame, key: str) -> DataFrame:
    """Trips per period key ``key`` (one of year_key, month_key, year_month_key, hour_key)."""
    keyed = trips.select(period_keys(F.col("start_time"))[key].alias(key))
    return count_by(keyed, [key])


def bike_count_by_year(trips: DataFrame) -> DataFrame:
    """Trips per start year key (yyyy)."""
    return bike_count_by_key(trips, "year_key")


def bike_count_by_month(trips: DataFrame) -> DataFrame:
    """Trips per calendar month key (MM), years pooled."""
    return bike_count_by_key(trips, "month_key")


def bike_count_by_year_month(trips: DataFrame) -> DataFrame:
    """Trips per year-month key (yyyy-MM)."""
    return bike_count_by_key(trips, "year_month_key")


def bike_count_by_hour(trips: DataFrame) -> DataFrame:
    """Trips per start hour key (HH), days pooled."""
    return bike_count_by_key(trips, "hour_key")


def bike_count_profiles_from_summary(summary: DataFrame) -> DataFrame:
    """Total, year, month, year_month and hour profiles from the hourly summary.

    ``summary`` holds trips per (trip_date, hour); its size follows the
    calendar, so the five roll-ups are small.
    """
    date_text = F.col("trip_date").cast("string")
    keys = {
        "year": F.substring(date_text, 1, 4),
        "month": F.substring(date_text, 6, 2),
        "year_month": F.substring(date_text, 1, 7),
        "hour": F.lpad(F.col("hour").cast("string"), 2, "0"),
    }
    total = summary.agg(F.coalesce(F.sum("trips"), F.lit(0)).cast("long").alias("trips")).select(
        F.lit("total").alias("profile"), F.lit(TOTAL_RECORDS_LABEL).alias("key"), "trips"
    )
    parts = [total]
    for profile, key in keys.items():
        parts.append(
            summary.groupBy(key.alias("key"))
            .agg(F.sum("trips").cast("long").alias("trips"))
            .select(F.lit(profile).alias("profile"), "key", "trips")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- ride

def _band(rides: DataFrame) -> DataFrame:
    return rides.withColumn("hour_band", plain_hour_band(F.col("hour")))


# Each ride profile: its keys and whether it counts only rows with a pickup
# hour (True) or every row (False).
RIDE_PROFILES = {
    "year_company": (["year", "company"], True),
    "year": (["year"], True),
    "month": (["month"], True),
    "hour": (["hour"], False),
    "hour_band": (["hour_band"], False),
    "year_month": (["year", "month"], False),
    "shared_by_month": (["year", "month", "shared_request_flag"], False),
    "weekday": (["weekday"], True),
    "year_weekday": (["year", "weekday"], True),
}

RIDE_PROFILE_COLUMNS = [
    "profile",
    "year",
    "month",
    "weekday",
    "hour",
    "hour_band",
    "company",
    "shared_request_flag",
    "trips",
]

_RIDE_KEY_TYPES = {
    "year": "int",
    "month": "int",
    "weekday": "int",
    "hour": "int",
    "hour_band": "string",
    "company": "string",
    "shared_request_flag": "string",
}


def ride_count_profile(enriched: DataFrame, profile: str) -> DataFrame:
    """One ride count profile of enriched rides, keys as named in ``RIDE_PROFILES``."""
    keys, hour_only = RIDE_PROFILES[profile]
    source = _band(enriched) if "hour_band" in keys else enriched
    return count_by(source, keys, counted="hour" if hour_only else None)


def ride_count_by_year_company(enriched: DataFrame) -> DataFrame:
    """Rides with a pickup hour per year and company."""
    return ride_count_profile(enriched, "year_company")


def ride_count_by_year(enriched: DataFrame) -> DataFrame:
    """Rides with a pickup hour per year."""
    return ride_count_profile(enriched, "year")


def ride_count_by_month(enriched: DataFrame) -> DataFrame:
    """Rides with a pickup hour per calendar month."""
    return ride_count_profile(enriched, "month")


def ride_count_by_hour(enriched: DataFrame) -> DataFrame:
    """All rides per pickup hour."""
    return ride_count_profile(enriched, "hour")


def ride_count_by_hour_band(enriched: DataFrame) -> DataFrame:
    """All rides per plain three-hour band."""
    return ride_count_profile(enriched, "hour_band")


def ride_count_by_year_month(enriched: DataFrame) -> DataFrame:
    """All rides per pickup year and month."""
    return ride_count_profile(enriched, "year_month")


def ride_count_shared_by_month(enriched: DataFrame) -> DataFrame:
    """All rides per pickup month and shared-request flag."""
    return ride_count_profile(enriched, "shared_by_month")


def ride_count_by_weekday(enriched: DataFrame) -> DataFrame:
    """Rides with a pickup hour per day of week."""
    return ride_count_profile(enriched, "weekday")


def ride_count_by_year_weekday(enriched: DataFrame) -> DataFrame:
    """Rides with a pickup hour per year and day of week."""
    return ride_count_profile(enriched, "year_weekday")


def ride_table_shape(enriched: DataFrame) -> DataFrame:
    """Row count, column count and schema of enriched rides with their hour band."""
    return table_shape(add_hour_band(enriched))


def ride_count_profiles_from_summary(summary: DataFrame) -> DataFrame:
    """All nine ride profiles as one table, rolled up from the ride hourly summary.

    The summary holds ``rows`` per (trip_date, hour, company,
    shared_request_flag).  A profile that counts only rows with a pickup
    hour sums ``rows`` over groups whose hour is not NULL.
    """
    base = summary.select(
        F.year("trip_date").alias("year"),
        F.month("trip_date").alias("month"),
        F.dayofweek("trip_date").alias("weekday"),
        "hour",
        plain_hour_band(F.col("hour")).alias("hour_band"),
        "company",
        "shared_request_flag",
        "rows",
        F.when(F.col("hour").isNotNull(), F.col("rows")).otherwise(F.lit(0)).alias("rows_with_hour"),
    )
    out = None
    for profile, (keys, hour_only) in RIDE_PROFILES.items():
        measure = "rows_with_hour" if hour_only else "rows"
        part = base.groupBy(*keys).agg(F.sum(measure).cast("long").alias("trips"))
        part = part.select(
            F.lit(profile).alias("profile"),
            *[
                (F.col(k) if k in keys else F.lit(None)).cast(t).alias(k)
                for k, t in _RIDE_KEY_TYPES.items()
            ],
            "trips",
        )
        out = part if out is None else out.unionByName(part)
    return out.select(*RIDE_PROFILE_COLUMNS)


def weekday_hour_counts(df: DataFrame, ts: str) -> DataFrame:
    """Trips per (weekday, hour) of ``ts`` (1 = Sunday), rows with NULL ``ts`` left out."""
    t: Column = F.col(ts)
    return count_by(
        df.filter(t.isNotNull()).select(F.dayofweek(t).alias("weekday"), F.hour(t).alias("hour")),
        ["weekday", "hour"],
    )
