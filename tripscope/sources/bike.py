"""Bike export readers: raw lines as a table or as text files, and clean-trip CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.functions.lines import parse_coordinate, parse_trip_time
from tripscope.schemas import CLEAN_TRIP_COLUMNS


def read_bike_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw export lines stored as a table of (source_file, line_no, value)."""
    return spark.read.parquet(path).select(
        F.col("source_file").cast("string"),
        F.col("line_no").cast("long"),
        F.col("value").cast("string"),
    )


def read_trip_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Many CSV export files scanned as one table of lines, headers included.

    ``source_file`` is the name of the export, which is a ``.csv`` file or a
    folder of that name holding its parts; the line's text is ``value``.
    Files are split across tasks by Spark's text source, so no task holds a
    whole file.
    """
    export = F.regexp_extract("_metadata.file_path", r"([^/=]+\.csv)(?:/[^/]*)?$", 1)
    name = F.when(export != "", export).otherwise(F.col("_metadata.file_name"))
    return spark.read.text(paths).select(name.alias("source_file"), F.col("value"))


CLEAN_TRIP_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CLEAN_TRIP_COLUMNS])


def read_clean_trips(spark: SparkSession, path: str) -> DataFrame:
    """Headerless six-field clean-trip CSV, fields named by position.

    Times must be ``yyyy-MM-dd HH:mm:ss``; coordinates are trimmed (so a
    tab ending a line is ignored) and read as doubles, NULL when empty.
    """
    raw = spark.read.schema(CLEAN_TRIP_TEXT_SCHEMA).option("header", "false").csv(path)
    return raw.select(
        parse_trip_time(F.col("start_time")).alias("start_time"),
        parse_trip_time(F.col("end_time")).alias("end_time"),
        *[parse_coordinate(F.col(c)).alias(c) for c in CLEAN_TRIP_COLUMNS[2:]],
    )
