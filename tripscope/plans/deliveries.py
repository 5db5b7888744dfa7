"""Loading monthly ride deliveries so that every ride is stored once.

A ride may be delivered several times, in one delivery or in later ones.  The
store keeps what each delivery month held, each distinct ride with its number
of copies, in one folder per load.  The latest load of a delivery month
counts, so loading a delivery again changes nothing, and months may be loaded
in any order.  The rides themselves, each with the month that first brought
it, are derived from that and stored beside it.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.schemas import RIDE_COLUMNS, RIDE_SCHEMA
from tripscope.sources.rides import read_ride_trips
from tripscope.sources.workspace import folder_names, new_run_dir, path_exists, table_path

_COPIES = T.StructType([*RIDE_SCHEMA.fields, T.StructField("delivery_month", T.StringType()), T.StructField("copies", T.LongType())])
_RIDES = T.StructType([*RIDE_SCHEMA.fields, T.StructField("delivery_month", T.StringType())])


def _complete(spark: SparkSession, folder: str) -> list[str]:
    """Finished loads in ``folder``, oldest first."""
    return sorted(name for name in folder_names(spark, folder) if path_exists(spark, f"{folder}/{name}/_SUCCESS"))


def delivered_copies(spark: SparkSession, store: str) -> DataFrame:
    """Distinct rides of every delivery month with their copies, as last loaded."""
    loads = [
        spark.read.schema(_COPIES).parquet(f"{store}/copies/{name}").withColumn("load", F.lit(name))
        for name in _complete(spark, f"{store}/copies")
    ]
    every = loads[0]
    for load in loads[1:]:
        every = every.union(load)
    if len(loads) == 1:
        return every.drop("load")
    # One row for each delivery month ever loaded.
    latest = every.groupBy("delivery_month").agg(F.max("load").alias("load"))
    return every.join(F.broadcast(latest), ["delivery_month", "load"]).select(*_COPIES.fieldNames())


def read_delivered_rides(spark: SparkSession, store: str) -> DataFrame:
    """Every ride once, with the delivery month that first brought it."""
    return spark.read.schema(_RIDES).parquet(f"{store}/rides/{_complete(spark, f'{store}/rides')[-1]}")


def load_deliveries(spark: SparkSession, deliveries: DataFrame, store: str) -> DataFrame:
    """Add deliveries (ride columns and ``delivery_month``) to ``store`` and return its rides."""
    load = f"{time.time_ns():020d}"
    # Copies are counted in each task first, so a ride delivered very often is no burden.
    copies = deliveries.groupBy(*RIDE_COLUMNS, "delivery_month").agg(F.count("*").alias("copies"))
    copies.write.parquet(f"{store}/copies/{load}")
    rides = delivered_copies(spark, store).groupBy(*RIDE_COLUMNS).agg(F.min("delivery_month").alias("delivery_month"))
    rides.write.parquet(f"{store}/rides/{load}")
    return read_delivered_rides(spark, store)


def delivery_progress(copies: DataFrame, rides: DataFrame) -> DataFrame:
    """Per pickup month and delivery month: new rides, repeated rows, and how complete the month then was."""
    keys = [F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month"), "delivery_month"]
    rows = copies.select(*keys, F.col("copies").alias("rows"), F.lit(0).cast("long").alias("new_rides"))
    new = rides.select(*keys, F.lit(0).cast("long"), F.lit(1).cast("long"))
    counts = rows.union(new).groupBy("year", "month", "delivery_month").agg(F.sum("rows").alias("rows"), F.sum("new_rides").alias("new_rides"))
    month = Window.partitionBy("year", "month")
    so_far = F.sum("new_rides").over(month.orderBy("delivery_month").rowsBetween(Window.unboundedPreceding, 0))
    return counts.select(
        "year",
        "month",
        "delivery_month",
        "new_rides",
        (F.col("rows") - F.col("new_rides")).alias("repeated_rows"),
        so_far.alias("rides_so_far"),
        (so_far / F.sum("new_rides").over(month) * 100).alias("complete_pct"),
    )


def load_ride_deliveries(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load the monthly deliveries, store each ride once and show how complete each month was after each delivery."""
    store = (store or new_run_dir(spark, "ride_deliveries")).rstrip("/")
    schema = T.StructType([T.StructField("delivery_file", T.StringType()), *RIDE_SCHEMA.fields])
    delivered = read_ride_trips(spark, table_path(data_dir, "ride_deliveries"), schema)
    deliveries = delivered.withColumn("delivery_month", F.substring("delivery_file", 1, 6))
    rides = load_deliveries(spark, deliveries, store)
    return delivery_progress(delivered_copies(spark, store), rides)


LOAD_RIDE_DELIVERIES_SQL = f"""
WITH delivered AS (SELECT *, substr(delivery_file, 1, 6) AS delivery_month FROM ride_deliveries),
rides AS (SELECT {", ".join(RIDE_COLUMNS)}, min(delivery_month) AS delivery_month FROM delivered GROUP BY {", ".join(RIDE_COLUMNS)}),
rows AS (SELECT year(pickup_datetime) AS year, month(pickup_datetime) AS month, delivery_month, count(*) AS n FROM delivered GROUP BY ALL),
new AS (SELECT year(pickup_datetime) AS year, month(pickup_datetime) AS month, delivery_month, count(*) AS n FROM rides GROUP BY ALL),
merged AS (
  SELECT r.year, r.month, r.delivery_month, coalesce(w.n, 0) AS new_rides, r.n - coalesce(w.n, 0) AS repeated_rows
  FROM rows r LEFT JOIN new w
    ON r.year IS NOT DISTINCT FROM w.year AND r.month IS NOT DISTINCT FROM w.month AND r.delivery_month = w.delivery_month
)
SELECT CAST(year AS INT) AS year, CAST(month AS INT) AS month, delivery_month, new_rides, repeated_rows,
  CAST(sum(new_rides) OVER (PARTITION BY year, month ORDER BY delivery_month) AS BIGINT) AS rides_so_far,
  sum(new_rides) OVER (PARTITION BY year, month ORDER BY delivery_month) / sum(new_rides) OVER (PARTITION BY year, month) * 100 AS complete_pct
FROM merged
"""
