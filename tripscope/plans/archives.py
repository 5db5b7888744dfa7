"""Jobs over zipped monthly bike exports kept in storage.

The archives are unpacked inside Spark tasks (``sources.archives``) and
staged once as Parquet: one status row per archive plus its lines.  Every
output (lines, unreadable list, clean trips, per-archive outcomes) is read
from that staged copy, so no archive is opened twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators import cleaning
from tripscope.schemas import CLEAN_TRIP_COLUMNS, KEPT
from tripscope.sources.archives import archive_lines, unpack_archives, unreadable_archives
from tripscope.sources.sinks import write_clean_trips
from tripscope.sources.workspace import new_run_dir, table_path

LINE_KEYS = ["path", "member", "line_no", "value"]


def archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored archive listing (path, content), one archive per row.

    Rows are spread by path so that archives are opened by different tasks.
    """
    archives = spark.read.parquet(table_path(data_dir, "bike_archives")).select("path", "content")
    return archives.repartition("path")


def staged_unpack(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Unpack every archive once into ``out/unpacked`` and read the staged rows back."""
    unpack_archives(archive_rows(spark, data_dir)).write.parquet(f"{out}/unpacked")
    return spark.read.parquet(f"{out}/unpacked")


def _run_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)


def unpack_bike_archives(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Text lines of every readable archive's trip members.

    Unreadable archives are listed with their path and error under
    ``unreadable``.  Returns path, member, line_no and value.
    """
    out = _run_dir(spark, "unpack_bike_archives", out_dir)
    unpacked = staged_unpack(spark, data_dir, out)
    unreadable_archives(unpacked).write.parquet(f"{out}/unreadable")
    return archive_lines(unpacked)


def clean_bike_archives(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean trips straight from the archives, checked exactly like export lines.

    Stores the trips as headerless sorted CSV under ``trips``; quarantines
    unreadable archives under ``unreadable``.  Every line is judged once and
    staged under ``classified``, partitioned by outcome: the folders other
    than ``outcome=kept`` hold the rejected lines with their reason.
    Returns the clean trips.
    """
    out = _run_dir(spark, "clean_bike_archives", out_dir)
    unpacked = staged_unpack(spark, data_dir, out)
    unreadable_archives(unpacked).write.parquet(f"{out}/unreadable")
    judged = cleaning.classify_bike_lines(archive_lines(unpacked)).select(
        *LINE_KEYS[:-1],
        F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value"),
        "reject_reason",
        "outcome",
        *CLEAN_TRIP_COLUMNS,
    )
    judged.write.partitionBy("outcome").parquet(f"{out}/classified")
    # The declared schema also reads the folder that no lines at all leave.
    stored = spark.read.schema(judged.schema).parquet(f"{out}/classified")
    trips = stored.filter(F.col("outcome") == KEPT).select(*CLEAN_TRIP_COLUMNS)
    write_clean_trips(trips, f"{out}/trips")
    return trips


def bike_archive_outcomes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per archive: readable or not, lines found, kept and rejected by reason."""
    out = _run_dir(spark, "bike_archive_outcomes", out_dir)
    unpacked = staged_unpack(spark, data_dir, out)
    classified = cleaning.classify_bike_lines(unpacked)
    return cleaning.archive_outcomes(classified).select(
        "path",
        "readable",
        "lines",
        "kept",
        "field_count",
        "header",
        "bad_timestamp",
        "non_positive_duration",
    )
