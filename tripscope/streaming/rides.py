"""Streaming ride ingest: enrichment, live hourly counts and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripscope.operators.enrichment import enrich_ride_trips
from tripscope.plans.rides import ENRICHED_CTE_SQL as _ENRICHED_CTE
from tripscope.schemas import ENRICHED_RIDE_SCHEMA, REQUIRED_RIDE_COLUMNS, RIDE_COLUMNS, RIDE_SCHEMA
from tripscope.sources.rides import check_ride_files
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

RIDE_TABLES = ["ride_trips_legacy", "ride_trips"]
HOURLY_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("company", T.StringType()),
        T.StructField("trips", T.LongType()),
    ]
)
STORED_RIDE_SCHEMA = T.StructType(RIDE_SCHEMA.fields + [T.StructField("pickup_month", T.StringType())])


def read_ride_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ride records landing under ``source``, read with the shared declared schema.

    The files present at start are checked for the required columns first.
    """
    check_ride_files(spark, watch_path(source), REQUIRED_RIDE_COLUMNS)
    reader = spark.readStream.schema(RIDE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(watch_path(source))


def read_ride_streams(spark: SparkSession, sources: list[str], max_files_per_trigger: int | None = None) -> DataFrame:
    """Several ride deliveries read as one stream."""
    streams = [read_ride_stream(spark, s, max_files_per_trigger) for s in sources]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def start_enrich_ride_trips(
    spark: SparkSession,
    sources: list[str],
    out: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Enrich arriving rides and append them to a Parquet store partitioned by year and month.

    Spark's file sink commits each batch exactly once, so a restart neither
    loses nor repeats rows.
    """
    enriched = enrich_ride_trips(read_ride_streams(spark, sources, max_files_per_trigger))
    writer = (
        enriched.writeStream.format("parquet")
        .partitionBy("year", "month")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .option("path", f"{out}/rides")
    )
    return with_trigger(writer, available_now, processing_time).start()


def stored_enriched_rides(spark: SparkSession, out: str) -> DataFrame:
    """The enriched rides an enrichment stream has committed."""
    return spark.read.schema(ENRICHED_RIDE_SCHEMA).parquet(f"{out}/rides").select(*ENRICHED_RIDE_SCHEMA.fieldNames())


def hour_start(ts: str = "pickup_datetime"):
    """The time cut down to its whole hour, on the wall clock."""
    t = F.col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def start_ride_hourly_counts(
    spark: SparkSession,
    sources: list[str],
    out: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running ride counts per (pickup hour, company), however late a ride arrives.

    No watermark drops late rows: there is one count per hour and company,
    so the calendar bounds both the state and what each batch stores.
    """
    rides = enrich_ride_trips(read_ride_streams(spark, sources, max_files_per_trigger))
    counts = (
        rides.filter(F.col("pickup_datetime").isNotNull())
        .groupBy(hour_start().alias("window_start"), "company")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return start_counts(spark, counts, out, available_now, processing_time)


def stored_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest count of every (hour, company) a counting stream has seen."""
    return stored_counts(spark, out, HOURLY_COUNT_SCHEMA)


def start_dedupe_ride_trips(
    spark: SparkSession,
    sources: list[str],
    out: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each distinct ride record once, whenever its copies arrive.

    The stream keeps no state.  The store is partitioned by pickup month,
    and a batch's records are compared (NULL equal to NULL) with those that
    earlier batches stored for the batch's own months.  A replayed batch
    leaves its own folder out of the comparison and overwrites it.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        month = F.coalesce(F.date_format("pickup_datetime", "yyyy-MM"), F.lit("none"))
        arrived = batch.withColumn("pickup_month", month)
        months = [r["pickup_month"] for r in arrived.select("pickup_month").distinct().collect()]
        stored = read_batches(batch.sparkSession, out, "rides", STORED_RIDE_SCHEMA)
        earlier = stored.filter((F.col("batch_id") < batch_id) & F.col("pickup_month").isin(months))
        new = arrived.subtract(earlier.select(*arrived.columns))
        new.hint("rebalance", "pickup_month").write.mode("overwrite").partitionBy("pickup_month").parquet(
            batch_folder(out, "rides", batch_id)
        )

    writer = (
        read_ride_streams(spark, sources, max_files_per_trigger)
        .select(*RIDE_COLUMNS)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{out}/_checkpoint")
    )
    return with_trigger(writer, available_now, processing_time).start()


def stored_distinct_rides(spark: SparkSession, out: str) -> DataFrame:
    """The distinct ride records a dedupe stream has stored."""
    return read_batches(spark, out, "rides", STORED_RIDE_SCHEMA).select(*RIDE_COLUMNS)


# ------------------------------------------------------------------ jobs

def _sources(data_dir: str) -> list[str]:
    return [table_path(data_dir, t) for t in RIDE_TABLES]


def stream_enrich_ride_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the enrichment stream over both stored ride tables and return the store."""
    out = out_dir or new_run_dir(spark, "stream_enrich_ride_trips")
    run_to_end(start_enrich_ride_trips(spark, _sources(data_dir), out))
    return stored_enriched_rides(spark, out)


def stream_ride_hourly_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the hourly counting stream over both stored ride tables and return the counts."""
    out = out_dir or new_run_dir(spark, "stream_ride_hourly_counts")
    run_to_end(start_ride_hourly_counts(spark, _sources(data_dir), out))
    return stored_hourly_counts(spark, out)


def stream_dedupe_ride_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the dedupe stream over both stored ride tables and return the distinct records."""
    out = out_dir or new_run_dir(spark, "stream_dedupe_ride_trips")
    run_to_end(start_dedupe_ride_trips(spark, _sources(data_dir), out))
    return stored_distinct_rides(spark, out)


# --------------------------------------------------------------- reference SQL

# DuckDB statement over the stored ride tables stating the final counts.
RIDE_HOURLY_COUNTS_SQL = (
    _ENRICHED_CTE
    + "SELECT date_trunc('hour', pickup_datetime) AS window_start, company, CAST(count(*) AS BIGINT) AS trips "
    + "FROM picked GROUP BY 1, 2"
)
