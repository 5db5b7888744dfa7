"""Streaming bike ingest: export lines and zipped exports as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripscope.operators.cleaning import classify_bike_lines, kept_trips, rejected_lines
from tripscope.schemas import BIKE_LINE_SCHEMA, CLEAN_TRIP_COLUMNS, CLEAN_TRIP_SCHEMA
from tripscope.sources.archives import archive_lines, unpack_archives, unreadable_archives
from tripscope.sources.workspace import new_run_dir, table_path
from tripscope.streaming.common import (
    batch_folder,
    read_batches,
    run_to_end,
    start_counts,
    stored_counts,
    watch_path,
    with_trigger,
)

REJECT_SCHEMA = T.StructType(BIKE_LINE_SCHEMA.fields + [T.StructField("reject_reason", T.StringType())])
ARCHIVE_REJECT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
    ]
)
UNREADABLE_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("error", T.StringType())])
MONTH_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("trips", T.LongType()),
    ]
)


def read_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Export lines (source_file, line_no, value) from Parquet files landing under ``source``."""
    reader = spark.readStream.schema(BIKE_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(watch_path(source))


def start_clean_bike_lines(
    spark: SparkSession,
    source: str,
    out: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Clean arriving export lines into ``out/trips``, quarantining rejects in ``out/rejects``.

    Each micro-batch is checked once and written to folders named by its
    batch id; a batch replayed after a restart overwrites its own folders,
    so the stored trips stay exactly one row per passing line.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_bike_lines(batch).persist()
        kept_trips(classified).write.mode("overwrite").parquet(batch_folder(out, "trips", batch_id))
        rejected_lines(classified).write.mode("overwrite").parquet(batch_folder(out, "rejects", batch_id))
        classified.unpersist()

    writer = (
        read_line_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{out}/_checkpoint")
    )
    return with_trigger(writer, available_now, processing_time).start()


def stored_stream_trips(spark: SparkSession, out: str) -> DataFrame:
    """The clean trips a cleaning stream has stored so far."""
    return read_batches(spark, out, "trips", CLEAN_TRIP_SCHEMA).select(*CLEAN_TRIP_COLUMNS)


def start_bike_monthly_counts(
    spark: SparkSession,
    source: str,
    out: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running clean-trip counts per start (year, month), updated as lines arrive.

    The counts live in the stream's state: one entry per month, so the
    calendar bounds both the state and what each batch stores.
    """
    trips = kept_trips(classify_bike_lines(read_line_stream(spark, source, max_files_per_trigger)))
    counts = trips.groupBy(
        F.year("start_time").alias("year"), F.month("start_time").alias("month")
    ).agg(F.count(F.lit(1)).alias("trips"))
    return start_counts(spark, counts, out, available_now, processing_time)


def stored_monthly_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest count of every month a counting stream has seen."""
    return stored_counts(spark, out, MONTH_COUNT_SCHEMA)


ARCHIVE_ROW_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("content", T.BinaryType())])
# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def read_archive_stream(
    spark: SparkSession, source: str, fmt: str = "binaryFile", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Archives landing under ``source`` as (path, content) rows.

    ``fmt="binaryFile"`` watches a landing folder of zip files; ``"parquet"``
    watches Parquet files that already hold such rows.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fmt == "binaryFile":
        return (
            reader.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .option("pathGlobFilter", "*.zip")
            .load(source)
            .select("path", "content")
        )
    return reader.schema(ARCHIVE_ROW_SCHEMA).parquet(watch_path(source))


def start_bike_archive_ingest(
    spark: SparkSession,
    source: str,
    out: str,
    fmt: str = "binaryFile",
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Unpack and clean each newly landed archive exactly once.

    The file source hands every archive to exactly one batch and the
    checkpoint remembers which; each batch stores its clean trips,
    rejected lines and unreadable archives in folders named by its id.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        unpacked = unpack_archives(batch).persist()
        classified = classify_bike_lines(archive_lines(unpacked))
        kept_trips(classified).write.mode("overwrite").parquet(batch_folder(out, "trips", batch_id))
        rejected_lines(classified, ["path", "member", "line_no", "value"]).write.mode("overwrite").parquet(
            batch_folder(out, "rejects", batch_id)
        )
        unreadable_archives(unpacked).write.mode("overwrite").parquet(batch_folder(out, "unreadable", batch_id))
        unpacked.unpersist()

    writer = (
        read_archive_stream(spark, source, fmt, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{out}/_checkpoint")
    )
    return with_trigger(writer, available_now, processing_time).start()


# ------------------------------------------------------------------ jobs

def stream_clean_bike_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the cleaning stream over the stored export lines and return the stored trips."""
    out = out_dir or new_run_dir(spark, "stream_clean_bike_lines")
    run_to_end(start_clean_bike_lines(spark, table_path(data_dir, "bike_lines"), out))
    return stored_stream_trips(spark, out)


def stream_bike_monthly_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the monthly counting stream over the stored export lines and return the counts."""
    out = out_dir or new_run_dir(spark, "stream_bike_monthly_counts")
    run_to_end(start_bike_monthly_counts(spark, table_path(data_dir, "bike_lines"), out))
    return stored_monthly_counts(spark, out)


def stream_bike_archive_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the archive stream over the stored archive listing and return the stored trips."""
    out = out_dir or new_run_dir(spark, "stream_bike_archive_ingest")
    run_to_end(start_bike_archive_ingest(spark, table_path(data_dir, "bike_archives"), out, fmt="parquet"))
    return stored_stream_trips(spark, out)
