"""Bike line cleaning: check every raw export line and keep the valid trips.

A line passes four checks in order; the first it fails names its
``reject_reason``:

* ``field_count``            not 13 (current layout) or 15 (legacy) fields
* ``header``                 field 0 holds the layout's header marker
* ``bad_timestamp``          a time is not a real yyyy-MM-dd HH:mm:ss time
* ``non_positive_duration``  the end is not strictly after the start

Cleaning is a pure projection and filter: one scan, no shuffle, no Python.
Repeated lines are kept, one trip per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.calendar import duration_seconds
from tripscope.functions.lines import (
    current_time_texts,
    field,
    is_header,
    layout_of,
    legacy_time_texts,
    parse_coordinate,
    parse_trip_time,
    split_fields,
)
from tripscope.schemas import CLEAN_TRIP_COLUMNS, CURRENT_LAYOUT, KEPT, LEGACY_LAYOUT, OUTCOMES

_FIELDS = "_fields"


def classify_bike_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Input columns plus ``reject_reason`` (NULL when kept), ``outcome`` and the six trip columns.

    The trip columns hold the parsed values as used by the checks; they are
    only meaningful for kept lines.
    """
    split = lines.withColumn(_FIELDS, split_fields(F.col(value)))
    f = F.col(_FIELDS)
    is_current = F.size(f) == CURRENT_LAYOUT["fields"]
    cur_start, cur_end = current_time_texts(f)
    leg_start, leg_end = legacy_time_texts(f)
    parsed = split.select(
        *lines.columns,
        layout_of(f).alias("_layout"),
        is_header(f).alias("_header"),
        parse_trip_time(F.when(is_current, cur_start).otherwise(leg_start)).alias("start_time"),
        parse_trip_time(F.when(is_current, cur_end).otherwise(leg_end)).alias("end_time"),
        F.col(_FIELDS),
    )
    start, end = F.col("start_time"), F.col("end_time")
    reason = (
        F.when(F.col("_layout").isNull(), F.lit("field_count"))
        .when(F.col("_header"), F.lit("header"))
        .when(start.isNull() | end.isNull(), F.lit("bad_timestamp"))
        .when(end <= start, F.lit("non_positive_duration"))
    )
    checked = parsed.withColumn("reject_reason", reason)
    row = F.struct(
        F.col("reject_reason"),
        F.coalesce(F.col("reject_reason"), F.lit(KEPT)).alias("outcome"),
        start.alias("start_time"),
        end.alias("end_time"),
        F.col(_FIELDS),
    )
    # Emit each line's outcome as a row of its own (a one-element inline).  A
    # filter on the outcome then reads these values; without this step
    # Catalyst pushes such filters below the parsing and repeats the split
    # and the regular expressions once for every reference.  The input
    # columns pass beside it, so a job that does not use them never reads them.
    # The fields go along, so coordinates are parsed only where they are used.
    judged = checked.select(*lines.columns, F.inline(F.array(row)))
    coordinates = [
        parse_coordinate(F.when(is_current, field(f, ci)).otherwise(field(f, li))).alias(name)
        for name, ci, li in zip(
            CLEAN_TRIP_COLUMNS[2:], CURRENT_LAYOUT["coordinates"], LEGACY_LAYOUT["coordinates"]
        )
    ]
    return judged.select(*lines.columns, "reject_reason", "outcome", "start_time", "end_time", *coordinates)


def kept_trips(classified: DataFrame) -> DataFrame:
    """The six trip columns of the lines that passed every check."""
    return classified.filter(F.col("reject_reason").isNull()).select(*CLEAN_TRIP_COLUMNS)


def rejected_lines(classified: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Failing lines, unchanged, with the first rule they fail."""
    keys = ["source_file", "line_no", "value"] if keys is None else keys
    return classified.filter(F.col("reject_reason").isNotNull()).select(*keys, "reject_reason")


def clean_bike_trips(lines: DataFrame, value: str = "value", strict: bool = False) -> DataFrame:
    """Valid six-column trips of raw export lines, repeats included.

    With ``strict`` the job fails on the first line with a bad time instead
    of dropping it.
    """
    classified = classify_bike_lines(lines, value)
    if strict:
        classified = classified.withColumn(
            "reject_reason",
            F.when(
                F.col("reject_reason") == "bad_timestamp",
                F.raise_error(F.concat(F.lit("unparsable trip time in line: "), F.col(value))),
            ).otherwise(F.col("reject_reason")),
        )
    return kept_trips(classified)


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Exactly one row per cleaning outcome with its line count, 0 when none.

    A single global aggregate (always one row) unpivoted into five rows, so
    absent outcomes still appear and no join is needed.
    """
    counts = classified.agg(
        *[F.count_if(F.col("outcome") == F.lit(o)).alias(o) for o in OUTCOMES]
    )
    return counts.select(
        F.stack(F.lit(len(OUTCOMES)), *[x for o in OUTCOMES for x in (F.lit(o), F.col(o))]).alias(
            "outcome", "lines"
        )
    )


def layout_census(lines: DataFrame, value: str = "value", by: str = "source_file") -> DataFrame:
    """Per file: lines, current-layout, legacy-layout, other and header lines."""
    f = split_fields(F.col(value))
    n = F.size(f)
    staged = lines.select(
        by,
        (n == CURRENT_LAYOUT["fields"]).alias("_current"),
        (n == LEGACY_LAYOUT["fields"]).alias("_legacy"),
        is_header(f).alias("_header"),
    )
    return staged.groupBy(by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_current").alias("current_lines"),
        F.count_if("_legacy").alias("legacy_lines"),
        F.count_if(~F.col("_current") & ~F.col("_legacy")).alias("other_lines"),
        F.count_if("_header").alias("header_lines"),
    )


def add_duration_seconds(trips: DataFrame, start: str = "start_time", end: str = "end_time") -> DataFrame:
    """Signed wall-clock seconds from start to end as ``duration_sec``."""
    return trips.withColumn("duration_sec", duration_seconds(F.col(start), F.col(end)))


def filter_positive_duration(trips: DataFrame) -> DataFrame:
    """Trips lasting strictly more than 0 seconds."""
    return trips.filter(F.col("duration_sec") > 0)


def late_trips_by_file(classified: DataFrame) -> DataFrame:
    """Per export file: kept trips and those starting outside the file's month.

    The file month is the first six characters of the file name (yyyyMM).
    """
    kept = classified.filter(F.col("reject_reason").isNull())
    start_month = F.format_string("%04d%02d", F.year("start_time"), F.month("start_time"))
    return kept.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(start_month != F.substring(F.col("source_file"), 1, 6)).alias("other_month_trips"),
    )


def trip_file_lag(classified: DataFrame) -> DataFrame:
    """Kept trips per export file month and how many months before it they start.

    ``lag_months`` is the file month (first six characters of the file
    name, yyyyMM) minus the trip's start month: 0 for a trip in its own
    month's file, 1 for a trip delivered one month late, and so on.
    """
    kept = classified.filter(F.col("reject_reason").isNull())
    file_month = F.substring(F.col("source_file"), 1, 6)
    file_index = F.substring(file_month, 1, 4).try_cast("int") * 12 + F.substring(file_month, 5, 2).try_cast("int")
    start_index = F.year("start_time") * 12 + F.month("start_time")
    staged = kept.select(file_month.alias("file_month"), (file_index - start_index).alias("lag_months"))
    return staged.groupBy("file_month", "lag_months").agg(F.count(F.lit(1)).alias("trips"))


def archive_outcomes(unpacked_classified: DataFrame) -> DataFrame:
    """Per archive: readable, lines found, kept and rejected by first reason.

    Input is unpacked archives (status rows and line rows) with lines
    classified.  One aggregation over the union of status and line rows
    gives every archive a row, the unreadable ones with zero counts.
    """
    is_line = F.col("member").isNotNull()
    return unpacked_classified.groupBy("path").agg(
        F.bool_and("readable").alias("readable"),
        F.count_if(is_line).alias("lines"),
        *[
            F.count_if(is_line & (F.col("outcome") == F.lit(o))).alias(o)
            for o in OUTCOMES
        ],
    ).select("path", "readable", "lines", *OUTCOMES)
