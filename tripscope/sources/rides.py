"""Ride-hail trip readers with a declared, validated schema."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.schemas import REQUIRED_RIDE_COLUMNS, RIDE_SCHEMA


class MissingColumnsError(ValueError):
    """A ride delivery lacks columns the jobs depend on."""


def check_columns(found: list[str], required: list[str], what: str) -> None:
    """Raise when a required column is absent (names compared case-insensitively)."""
    have = {c.lower() for c in found}
    missing = [c for c in required if c.lower() not in have]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def _footer_columns(spark: SparkSession, file: str) -> list[str]:
    """Column names in the footer of one Parquet file, read without a Spark job."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, spark._jsc.hadoopConfiguration())
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        return [field.getName() for field in reader.getFileMetaData().getSchema().getFields()]
    finally:
        reader.close()


def check_ride_files(spark: SparkSession, path: str, required: list[str]) -> None:
    """Raise with the file's name when any file under ``path`` lacks a required column.

    Each file's footer is read on its own: Spark looks at one file of a
    folder only, and merged footers would hide a gap.  Many files need no
    more Spark jobs than one.
    """
    table = spark.read.parquet(path)
    files = table.inputFiles()
    if not files:
        check_columns(table.columns, required, path)
    with ThreadPoolExecutor(max_workers=32) as pool:
        for file, found in zip(files, pool.map(lambda f: _footer_columns(spark, f), files)):
            check_columns(found, required, file)


def read_ride_trips(
    spark: SparkSession,
    path: str,
    schema: T.StructType = RIDE_SCHEMA,
    required: list[str] | None = None,
) -> DataFrame:
    """Monthly ride Parquet read with a declared schema.

    Every file's own schema is only consulted to check that the required
    columns exist; the data is read with ``schema``, which widens 32-bit
    zone ids to 64 bits, matches names case-insensitively and gives NULL
    for a column a layout lacks.  File footers are never merged.
    """
    required = REQUIRED_RIDE_COLUMNS if required is None else required
    check_ride_files(spark, path, required)
    return spark.read.schema(schema).parquet(path)


def reconcile_ride_layouts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """All ride deliveries as one table, tagged by ``source`` (the dict key).

    Rows are neither filtered nor changed; columns keep their names and
    values in the shared schema.
    """
    parts = [
        read_ride_trips(spark, path).withColumn("source", F.lit(source))
        for source, path in paths.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
