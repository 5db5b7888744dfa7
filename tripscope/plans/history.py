"""One stored history of all trips, bike-share and ride-hail, from every raw source.

A store is a folder of versions.  Each run builds a whole new version beside
the ones before and writes its record counts last; readers take the newest
version that has them.  So a run that stops halfway leaves the history as it
was, and a rerun replaces it and never adds to it.  Older versions can be
removed once nobody reads them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.calendar import duration_minutes
from tripscope.operators.cleaning import classify_bike_lines
from tripscope.plans.archives import staged_unpack
from tripscope.plans.bike import LineCountMismatch, bike_lines
from tripscope.plans.rides import RIDE_TABLES
from tripscope.schemas import KEPT
from tripscope.sources.archives import archive_lines, unreadable_archives
from tripscope.sources.rides import reconcile_ride_layouts
from tripscope.sources.sinks import write_trips_partitioned
from tripscope.sources.workspace import folder_names, new_run_dir, path_exists, table_path

HISTORY_SCHEMA = (
    "source string, mode string, start_time timestamp_ntz, end_time timestamp_ntz, duration_min long, year int, month int"
)
BIKE_SOURCES = ["bike_lines", "bike_archives"]


def read_trip_history(spark: SparkSession, store: str) -> DataFrame:
    """The trips of the newest complete version in ``store``."""
    complete = [name for name in folder_names(spark, store) if path_exists(spark, f"{store}/{name}/counts/_SUCCESS")]
    if not complete:
        raise FileNotFoundError(f"{store} holds no complete trip history")
    trips = spark.read.schema(HISTORY_SCHEMA).parquet(f"{store}/{max(complete)}/trips")
    return trips.select("source", "mode", "start_time", "end_time", "duration_min", "year", "month")


def _checked_bike_lines(spark: SparkSession, data_dir: str, version: str) -> tuple[DataFrame, DataFrame]:
    """All bike lines by source, and the same with their cleaning outcome, judged once and stored."""
    unpacked = staged_unpack(spark, data_dir, version)
    unreadable_archives(unpacked).write.parquet(f"{version}/unreadable_archives")
    lines = (
        bike_lines(spark, data_dir)
        .select(F.lit("bike_lines").alias("source"), F.col("source_file").alias("file"), F.lit(None).cast("string").alias("member"), "line_no", "value")
        .union(archive_lines(unpacked).select(F.lit("bike_archives"), "path", "member", "line_no", "value"))
    )
    judged = classify_bike_lines(lines).select(
        "source",
        "file",
        "member",
        "line_no",
        F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value"),
        "reject_reason",
        "outcome",
        "start_time",
        "end_time",
    )
    judged.write.partitionBy("outcome").parquet(f"{version}/bike_records")
    return lines, spark.read.schema(judged.schema).parquet(f"{version}/bike_records")


def _store_counts(spark: SparkSession, read: DataFrame, stored: DataFrame, rejected: DataFrame, path: str) -> None:
    """Records read, stored and rejected per source; raises when they do not add up."""
    tables = {"records_read": read, "records_stored": stored, "records_rejected": rejected}
    found = {name: {r["source"]: r["count"] for r in table.groupBy("source").count().collect()} for name, table in tables.items()}
    rows = [(source, *[found[name].get(source, 0) for name in tables]) for source in [*BIKE_SOURCES, *RIDE_TABLES.values()]]
    for source, total, kept, dropped in rows:
        if total != kept + dropped:
            raise LineCountMismatch(f"{source}: {total} records read, {kept} stored and {dropped} rejected")
    spark.createDataFrame(rows, f"source string, {', '.join(f'{name} long' for name in tables)}").coalesce(1).write.json(path)


def build_trip_history(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Store every bike and ride trip of all raw sources as one history and return it.

    A version of the store holds ``trips`` (Parquet by mode, year and month),
    ``bike_records`` (every folder but ``outcome=kept`` is the quarantine of
    rejected lines, with source and reason), ``unreadable_archives`` and
    ``counts`` (records read, stored and rejected per source).  Rides are not
    filtered, and repeats are kept.
    """
    store = (store or new_run_dir(spark, "trip_history")).rstrip("/")
    version = f"{store}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    lines, checked = _checked_bike_lines(spark, data_dir, version)
    rides = reconcile_ride_layouts(spark, {table: table_path(data_dir, table) for table in RIDE_TABLES.values()})

    start, end = F.col("start_time"), F.col("end_time")
    trips = (
        checked.filter(F.col("outcome") == KEPT)
        .select("source", F.lit("bike").alias("mode"), "start_time", "end_time")
        .union(rides.select("source", F.lit("ride"), "pickup_datetime", "dropoff_datetime"))
        .withColumns({"duration_min": duration_minutes(start, end), "year": F.year(start), "month": F.month(start)})
    )
    write_trips_partitioned(trips, f"{version}/trips", ("mode", "year", "month"))
    stored = spark.read.schema(HISTORY_SCHEMA).parquet(f"{version}/trips")
    read = lines.select("source").union(rides.select("source"))
    _store_counts(spark, read, stored, checked.filter(F.col("outcome") != KEPT), f"{version}/counts")
    return read_trip_history(spark, store)
