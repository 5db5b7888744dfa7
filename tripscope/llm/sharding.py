"""Dealing documents into shards of nearly equal size without splitting groups."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.sources.workspace import new_run_dir

#: Groups are bundled by a hash, so that the heap handles this many items at most.
BUNDLES = 65_536
#: Rows of all shards that get their slots together.
STRIPE_ROWS = 200_000


def longest_first(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item when items, largest first, go to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    out = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + sizes[item], shard))
        out[item] = shard
    return out


def shard_documents(
    spark: SparkSession, documents: DataFrame, id_column: str, size: Column, group: Column, shards: int, **carried: Column
) -> DataFrame:
    """Documents dealt into ``shards`` of nearly equal total ``size``; equal ``group`` values stay together.

    Returns ``doc_id, size``, the ``carried`` columns, ``shard`` (from 0) and
    ``slot`` (place in the shard, gapless from 0).

    Groups are bundled by a hash of their value into at most ``BUNDLES``
    bundles, whose sizes Spark adds up; the bundles, sorted by size, go to
    the least-loaded shard through a heap.  With fewer groups than bundles
    nearly every group is dealt on its own.  A group larger than a fair
    share makes its shard larger, since it may not be split.

    A NULL group is a group of its own and a NULL size counts as 0; rows with
    a NULL or repeated id keep their own slots; an empty table gives an empty
    result.
    """
    folder = new_run_dir(spark, "sharding")
    rows = documents.select(
        F.col(f"`{id_column}`").cast("long").alias("doc_id"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        F.pmod(F.xxhash64(group), F.lit(BUNDLES)).cast("int").alias("bundle"),
        *[column.alias(name) for name, column in carried.items()],
    )
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    bundles = rows.groupBy("bundle").agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("bundle").toPandas()
    stripes = max(1, -(-int(bundles["n"].sum()) // STRIPE_ROWS))
    dealt = spark.createDataFrame(
        [(int(b), s) for b, s in zip(bundles["bundle"], longest_first(bundles["size"].tolist(), shards))], "bundle int, shard int"
    )
    placed = rows.join(F.broadcast(dealt), "bundle").withColumn(
        "stripe", F.pmod(F.xxhash64("doc_id", "size"), F.lit(stripes * shards)).cast("int")
    )
    # A shard's slots run stripe by stripe, so that no task holds a whole shard.
    counts = placed.groupBy("shard", "stripe").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("stripe").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "stripe", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    within = Window.partitionBy("shard", "stripe").orderBy("doc_id", "size")
    numbered = placed.withColumn("place", F.row_number().over(within)).join(starts, ["shard", "stripe"])
    return numbered.select("doc_id", "size", *carried, "shard", (F.col("begin") + F.col("place") - 1).alias("slot"))
