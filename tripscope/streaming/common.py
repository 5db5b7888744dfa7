"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripscope.sources.workspace import path_exists, remove_own_folder


def watch_path(path: str) -> str:
    """Path a file stream can watch: a folder as it is, a single file as a glob matching only it.

    Spark's file stream source watches folders or globs; a table stored as
    one file is therefore watched through a glob that matches just that
    file's name.
    """
    if path.endswith((".parquet", ".zip", ".csv")) and "*" not in path and "[" not in path:
        return f"{path[:-1]}[{path[-1]}]"
    return path


def with_trigger(writer: DataStreamWriter, available_now: bool, processing_time: str) -> DataStreamWriter:
    """Run until the data present now is processed, or keep running on a timer."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_folder(out: str, name: str, batch_id: int) -> str:
    """Folder of one micro-batch's output; a replayed batch overwrites it."""
    return f"{out.rstrip('/')}/{name}/batch_id={batch_id}"


def read_batches(spark: SparkSession, out: str, name: str, schema: T.StructType) -> DataFrame:
    """All micro-batch folders of ``name`` under ``out``, with their ``batch_id``."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    folder = f"{out.rstrip('/')}/{name}"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(folder)


def start_counts(
    spark: SparkSession, counts: DataFrame, out: str, available_now: bool, processing_time: str
) -> StreamingQuery:
    """Keep running ``counts`` up to date under ``out``.

    Every batch stores all counts, so readers need its folder alone.  Each
    task stores the counts of its own part of the state: one task for all
    would hold every part's memory at once.  The folder before it stays for
    readers that have already begun; older ones of this run are removed.
    """
    written: list[str] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = batch_folder(out, "counts", batch_id)
        batch.write.mode("overwrite").parquet(folder)
        if folder not in written:
            written.append(folder)
        while len(written) > 2:
            remove_own_folder(spark, written.pop(0))

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{out}/_checkpoint")
    )
    return with_trigger(writer, available_now, processing_time).start()


def stored_counts(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """The counts of the newest batch that a counting stream has stored."""
    batches = read_batches(spark, out, "counts", schema)
    newest = batches.agg(F.max("batch_id")).first()[0]
    return batches.filter(F.col("batch_id") == F.lit(newest)).drop("batch_id")
