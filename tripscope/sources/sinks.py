"""Writers for clean trips, count files, reports and enriched rides."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.schemas import CLEAN_TRIP_COLUMNS, TRIP_TIME_FORMAT

# Spark's CSV writer trims values by default; labels with meaningful
# spaces (such as the total-count label) must come back unchanged.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Reports double a quote inside a quoted value, as most CSV readers expect.
REPORT_CSV = {**KEEP_SPACES, "escape": '"', "header": "true", "timestampNTZFormat": TRIP_TIME_FORMAT}


def sort_trips(trips: DataFrame) -> DataFrame:
    """All trips ordered by the six clean columns, duplicates kept.

    A global sort: Spark samples the keys and range-partitions, so each
    task sorts one key range and the part files come out in order.  A row
    id breaks ties, so a long run of identical trips can still be split
    between tasks instead of landing in one range.
    """
    return (
        trips.select(*CLEAN_TRIP_COLUMNS, F.monotonically_increasing_id().alias("_tie"))
        .orderBy(*CLEAN_TRIP_COLUMNS, "_tie")
        .drop("_tie")
    )


def write_clean_trips(trips: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Headerless six-field CSV, times as yyyy-MM-dd HH:mm:ss, sorted by all fields.

    A NULL coordinate is written as an empty field.  The part files follow
    the sort order; ``single_file`` merges the sorted ranges, in order, into
    one file (for small outputs only, since one task writes it).
    """
    ordered = sort_trips(trips.select(*CLEAN_TRIP_COLUMNS))
    if single_file:
        ordered = ordered.coalesce(1)
    (
        ordered
        .write.mode(mode)
        .options(**KEEP_SPACES)
        .option("header", "false")
        .option("timestampNTZFormat", TRIP_TIME_FORMAT)
        .csv(path)
    )


def write_counts_tsv(counts: DataFrame, path: str, key: str, mode: str = "errorifexists") -> None:
    """One tab-separated file of key and count, in key order.

    Meant for count profiles, whose size is bounded by the calendar; the
    single output task only ever sees the aggregated rows.
    """
    (
        counts.repartition(1)
        .sortWithinPartitions(key)
        .write.mode(mode)
        .options(**KEEP_SPACES)
        .option("sep", "\t")
        .option("header", "false")
        .csv(path)
    )


def read_counts_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A key and count file written by ``write_counts_tsv``."""
    return spark.read.schema(schema).options(**KEEP_SPACES).option("sep", "\t").csv(path)


def _with_texts(report: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """The report with ``pattern`` replaced in its text columns."""
    texts = [field.name for field in report.schema if isinstance(field.dataType, T.StringType)]
    return report.withColumns({name: F.regexp_replace(f"`{name}`", pattern, replacement) for name in texts})


def write_report_csv(report: DataFrame, path: str, order_by: list, mode: str = "errorifexists") -> None:
    """One CSV file with a header row, ordered by ``order_by``.

    The default mode fails when ``path`` already exists.  Reports are small
    aggregates, so a single writing task is enough.  The text ``\\N``, which
    stands for NULL when a report is read, gets one more backslash.
    """
    ordered = report.repartition(1).sortWithinPartitions(*order_by)
    _with_texts(ordered, r"^(\\+N)\z", r"\\$1").write.mode(mode).options(**REPORT_CSV).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A report written by ``write_report_csv``, with its columns typed by ``schema``.

    NULL is written as nothing and an empty text as a pair of quotes; both
    come back as they were, and so do texts with line breaks.
    """
    report = spark.read.schema(schema).options(**REPORT_CSV, nullValue="\\N", multiLine="true").csv(path)
    return _with_texts(report, r"^\\(\\+N)\z", "$1")


def write_trips_parquet(trips: DataFrame, path: str, max_records: int | None = None, mode: str = "errorifexists") -> None:
    """Trips as Parquet, optionally capping the rows per file."""
    writer = trips.write.mode(mode)
    if max_records:
        writer = writer.option("maxRecordsPerFile", int(max_records))
    writer.parquet(path)


def write_trips_partitioned(
    trips: DataFrame,
    path: str,
    by: tuple[str, ...] = ("year", "month"),
    mode: str = "errorifexists",
    max_records: int | None = None,
    replace_partitions: bool = False,
) -> None:
    """Trips as Parquet folders per value of ``by`` (year=.../month=...).

    Rows are rebalanced by the partition columns first: adaptive execution
    splits a month that holds a large share of all rows over several
    tasks and merges small ones, so files stay evenly sized and each task
    writes few folders.  With ``replace_partitions`` only the folders
    present in ``trips`` are replaced and the rest are left alone.
    """
    writer = trips.hint("rebalance", *by).write.mode(mode).partitionBy(*by)
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if max_records:
        writer = writer.option("maxRecordsPerFile", int(max_records))
    writer.parquet(path)


def run_together(writes: list[Callable[[], None]], max_parallel: int = 8) -> None:
    """Run independent small writes as concurrent Spark jobs.

    Each callable submits one job (for example one report file of a
    suite); running them side by side keeps the cluster busy instead of
    paying each small job's scheduling delay in turn.  The first error is
    raised once all have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(writes)))) as pool:
        futures = [pool.submit(w) for w in writes]
    for f in futures:
        f.result()
