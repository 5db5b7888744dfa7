"""Single-step column operators: each adds derived columns to a whole table.

These are the building blocks the cleaning, enrichment and report
operators are made of, exposed one by one so a pipeline can be assembled
or inspected step by step.  All are built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions import calendar, rides
from tripscope.functions import lines as line_fns
from tripscope.schemas import CLEAN_TRIP_COLUMNS, CURRENT_LAYOUT, LEGACY_LAYOUT

TEXT_COLUMNS = CLEAN_TRIP_COLUMNS


def split_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``fields``: the line split at every comma after trailing commas are removed."""
    return lines.withColumn("fields", line_fns.split_fields(F.col(value)))


def detect_layout(df: DataFrame) -> DataFrame:
    """Adds ``layout``: 'current' for 13 fields, 'legacy' for 15, NULL otherwise."""
    return df.withColumn("layout", line_fns.layout_of(F.col("fields")))


def drop_header_lines(df: DataFrame) -> DataFrame:
    """Removes header lines: field 0 holding 'ride' (13 fields) or 'duration' (15 fields)."""
    return df.filter(~line_fns.is_header(F.col("fields")))


def _project(df: DataFrame, layout: dict) -> DataFrame:
    f = F.col("fields")
    start_i, end_i = layout["times"]
    positions = [start_i, end_i, *layout["coordinates"]]
    keep = [c for c in df.columns if c not in ("fields", *TEXT_COLUMNS)]
    return df.filter(F.size(f) == layout["fields"]).select(
        *keep, *[line_fns.field(f, i).alias(name) for name, i in zip(TEXT_COLUMNS, positions)]
    )


def project_current_layout(df: DataFrame) -> DataFrame:
    """Current-layout lines as six text columns (fields 2, 3, 8, 9, 10, 11)."""
    return _project(df, CURRENT_LAYOUT)


def project_legacy_layout(df: DataFrame) -> DataFrame:
    """Legacy lines as six text columns (fields 1, 2, 5, 6, 9, 10)."""
    return _project(df, LEGACY_LAYOUT)


def project_trip_fields(df: DataFrame) -> DataFrame:
    """Lines of both layouts as six text columns in one projection, tagged by ``layout``.

    Picks each column's field position by the line's layout, so a table
    that mixes both layouts is read once; lines of neither layout are left
    out.
    """
    f = F.col("fields")
    is_current = F.size(f) == CURRENT_LAYOUT["fields"]
    current = [*CURRENT_LAYOUT["times"], *CURRENT_LAYOUT["coordinates"]]
    legacy = [*LEGACY_LAYOUT["times"], *LEGACY_LAYOUT["coordinates"]]
    keep = [c for c in df.columns if c not in ("fields", "layout", *TEXT_COLUMNS)]
    return df.filter(line_fns.layout_of(f).isNotNull()).select(
        *keep,
        line_fns.layout_of(f).alias("layout"),
        *[
            F.when(is_current, line_fns.field(f, ci)).otherwise(line_fns.field(f, li)).alias(name)
            for name, ci, li in zip(TEXT_COLUMNS, current, legacy)
        ],
    )


def union_trip_layouts(*parts: DataFrame) -> DataFrame:
    """All parts as one table (UNION ALL by column name)."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def trim_timestamp_text(df: DataFrame) -> DataFrame:
    """Cuts projected time text to ``yyyy-MM-dd HH:mm:ss`` by layout.

    Legacy: characters 2 to 20 of both times (skips the quote and the
    fraction).  Current: the end time is cut to the start time's length.
    """
    start, end = F.col("start_time"), F.col("end_time")
    legacy = F.col("layout") == F.lit(LEGACY_LAYOUT["name"])
    return df.withColumns(
        {
            "start_time": F.when(legacy, F.substring(start, 2, 19)).otherwise(start),
            "end_time": F.when(legacy, F.substring(end, 2, 19)).otherwise(F.left(end, F.length(start))),
        }
    )


def parse_trip_times(df: DataFrame) -> DataFrame:
    """Parses both time columns as zone-less ``yyyy-MM-dd HH:mm:ss``, NULL when not a real time."""
    return df.withColumns(
        {
            "start_time": line_fns.parse_trip_time(F.col("start_time")),
            "end_time": line_fns.parse_trip_time(F.col("end_time")),
        }
    )


def parse_coordinates(df: DataFrame) -> DataFrame:
    """Parses the four coordinate columns as doubles, NULL when empty or not a number."""
    return df.withColumns({c: line_fns.parse_coordinate(F.col(c)) for c in TEXT_COLUMNS[2:]})


def filter_delimited_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines that split into two or more comma-separated fields."""
    return lines.filter(F.size(line_fns.split_fields(F.col(value))) > 1)


def add_duration_minutes(trips: DataFrame, start: str, end: str, zone: str | None = None, name: str = "duration_min") -> DataFrame:
    """Adds floored whole minutes from ``start`` to ``end`` (each cut to whole seconds)."""
    return trips.withColumn(name, calendar.duration_minutes(F.col(start), F.col(end), zone))


def add_calendar_parts(trips: DataFrame, ts: str) -> DataFrame:
    """Adds trip_date, year, month, day, weekday (1 = Sunday) and hour of ``ts``."""
    return trips.withColumns(calendar.calendar_parts(F.col(ts)))


def add_hour_band_indexed(trips: DataFrame, hour: str = "hour") -> DataFrame:
    """Adds the numbered three-hour band ('1. 0-3' ... '8. 21-24'); NULL hour gives '2. 3-6'."""
    return trips.withColumn("hour_band", calendar.indexed_hour_band(F.col(hour)))


def add_hour_band(trips: DataFrame, hour: str = "hour") -> DataFrame:
    """Adds the plain three-hour band ('0-3' ... '21-24'); NULL hour gives '21-24'."""
    return trips.withColumn("hour_band", calendar.plain_hour_band(F.col(hour)))


def add_company(rides_df: DataFrame, names: dict[str, str] | None = None, default: str = "Others") -> DataFrame:
    """Adds ``company`` from the exact licence code; anything else is ``default``."""
    return rides_df.withColumn("company", rides.company_of(F.col("hvfhs_license_num"), names, default))


def add_total_fee(rides_df: DataFrame, parts: list[str] | None = None) -> DataFrame:
    """Adds ``total_fee``: the fee parts added left to right, NULL counting as 0."""
    return rides_df.withColumn("total_fee", rides.total_fee(parts))
