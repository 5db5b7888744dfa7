"""Winning back sound bike trips from lines that cleaning rejected.

Cleaning splits lines at every comma and takes times as they stand, so it
loses trips with a comma inside a quoted station name, with empty last
fields, or with fractions of a second in one place only.  Here lines are read
as quoted comma-separated fields instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.lines import field, parse_coordinate, parse_trip_time, quoted_fields
from tripscope.schemas import CLEAN_TRIP_COLUMNS, CURRENT_LAYOUT, LEGACY_LAYOUT


def recover_trips(rejects: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``recovered`` and the six trip columns to rejected lines.

    A line is recovered when it holds 13 or 15 fields, two real times and an
    end after the start; the trip columns are only meaningful then.
    """
    fields = F.col("_fields")
    read = rejects.withColumn("_fields", quoted_fields(F.regexp_replace(value, r"\r\z", "")))
    is_current = F.size(fields) == CURRENT_LAYOUT["fields"]

    def either(current: int, legacy: int) -> Column:
        return F.when(is_current, field(fields, current)).otherwise(field(fields, legacy))

    times = [
        parse_trip_time(F.regexp_replace(either(c, l), r"\.[0-9]+\z", "")).alias(name)
        for name, c, l in zip(CLEAN_TRIP_COLUMNS, CURRENT_LAYOUT["times"], LEGACY_LAYOUT["times"])
    ]
    coordinates = [
        parse_coordinate(either(c, l)).alias(name)
        for name, c, l in zip(CLEAN_TRIP_COLUMNS[2:], CURRENT_LAYOUT["coordinates"], LEGACY_LAYOUT["coordinates"])
    ]
    # Emitted as a row of its own, so that a filter on it does not repeat the parsing.
    trip = F.struct(F.size(fields).alias("_size"), *times, *coordinates)
    judged = read.select(*rejects.columns, F.inline(F.array(trip)))
    sound = F.col("_size").isin(CURRENT_LAYOUT["fields"], LEGACY_LAYOUT["fields"]) & (F.col("end_time") > F.col("start_time"))
    return judged.select(*rejects.columns, F.coalesce(sound, F.lit(False)).alias("recovered"), *CLEAN_TRIP_COLUMNS)
