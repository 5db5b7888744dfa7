"""Keeping a stored enriched ride table current as deliveries arrive.

Deliveries are loaded one after another.  A delivery may hold rides of
months already stored (late rows), so each load rebuilds every pickup
month it touches and replaces just those month folders, leaving the
others alone.

Every stored row remembers the delivery it came from.  A touched month is
rebuilt as its stored rows from *other* deliveries plus the new delivery's
rows, so it always equals the rows of all deliveries received so far.
Loading a delivery again, or rerunning a stopped load from the start,
therefore leaves the store as a single run would.  Rebuilt months are
staged and noted in a journal before they replace the stored ones; a load
that finds a noted but unfinished replacement completes it first.  Each load reads only
the touched month folders of the store and the delivery itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.operators.enrichment import enrich_ride_trips
from tripscope.schemas import ENRICHED_RIDE_SCHEMA
from tripscope.sources.rides import read_ride_trips
from tripscope.sources.sinks import write_trips_partitioned
from tripscope.sources.workspace import path_exists, remove_own_folder

MONTH_KEYS = ["year", "month"]
STORED_SCHEMA = T.StructType(ENRICHED_RIDE_SCHEMA.fields + [T.StructField("delivery", T.StringType())])


def _rides_path(store: str) -> str:
    return f"{store.rstrip('/')}/rides"


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The enriched rides of ``store``, without the delivery tag."""
    return spark.read.schema(STORED_SCHEMA).parquet(_rides_path(store)).select(*ENRICHED_RIDE_SCHEMA.fieldNames())


def _stored_rows(spark: SparkSession, store: str) -> DataFrame | None:
    if not path_exists(spark, _rides_path(store)):
        return None
    return spark.read.schema(STORED_SCHEMA).parquet(_rides_path(store))


def _note(spark: SparkSession, store: str, staging: str, state: str) -> None:
    """Add one line to the store's journal."""
    spark.createDataFrame([(staging, state)], "staging string, state string").coalesce(1).write.mode("append").json(
        f"{store.rstrip('/')}/_journal"
    )


def _swap_in(spark: SparkSession, store: str, staging: str) -> None:
    """Replace the months that ``staging`` holds, and note that it is done."""
    staged = spark.read.schema(STORED_SCHEMA).parquet(staging)
    write_trips_partitioned(staged, _rides_path(store), tuple(MONTH_KEYS), replace_partitions=True)
    _note(spark, store, staging, "done")


def finish_pending(spark: SparkSession, store: str) -> None:
    """Complete the replacement that a stopped load left unfinished, if any."""
    journal = f"{store.rstrip('/')}/_journal"
    if not path_exists(spark, journal):
        return
    notes = spark.read.schema("staging string, state string").json(journal)
    open_notes = notes.groupBy("staging").agg(F.max(F.col("state") == "done").alias("done")).filter("NOT done")
    for row in open_notes.collect():  # one at most: every load finishes it before it adds another
        _swap_in(spark, store, row["staging"])


def _month_filter(months: list[tuple]) -> F.Column:
    cond = F.lit(False)
    for year, month in months:
        y = F.col("year").isNull() if year is None else F.col("year") == F.lit(year)
        m = F.col("month").isNull() if month is None else F.col("month") == F.lit(month)
        cond = cond | (y & m)
    return cond


def load_delivery(spark: SparkSession, store: str, delivery: str) -> None:
    """Load one ride delivery (a Parquet path) into the month-partitioned ``store``.

    The touched months are the distinct pickup (year, month) pairs of the
    delivery, found by reading its pickup times only; there are at most
    twelve per calendar year present, so the list is small and becomes a
    partition filter on the store.  The rebuilt months are staged in a
    fresh folder first (so the store is never read and replaced by the same
    step), then swapped in with a dynamic partition overwrite; after that
    the staged copy is removed.
    """
    finish_pending(spark, store)
    incoming = enrich_ride_trips(read_ride_trips(spark, delivery)).withColumn("delivery", F.lit(delivery))
    # Only the pickup time is read to find the touched months.
    months = [(r["year"], r["month"]) for r in incoming.select(*MONTH_KEYS).distinct().collect()]
    if not months:
        return
    stored = _stored_rows(spark, store)
    rebuilt = incoming
    if stored is not None:
        others = stored.filter(_month_filter(months) & (F.col("delivery") != F.lit(delivery)))
        rebuilt = others.unionByName(incoming)
    staging = f"{store.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    rebuilt.write.parquet(staging)
    _note(spark, store, staging, "pending")
    _swap_in(spark, store, staging)
    remove_own_folder(spark, staging)


def upsert_ride_deliveries(spark: SparkSession, store: str, deliveries: list[str]) -> DataFrame:
    """Load ``deliveries`` in order into ``store`` and return the stored rides."""
    for delivery in deliveries:
        load_delivery(spark, store, delivery)
    return read_store(spark, store)
