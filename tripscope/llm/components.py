"""Connected components of a link table, computed by Spark joins and aggregations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.sources.workspace import new_run_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    hung = both.filter("b > a").join(smallest, "a")
    return hung.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them (links have a > b)."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    hung = links.join(smallest, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hung.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def _is_done(links: DataFrame) -> bool:
    """Whether every node hangs directly on one smallest node."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1))
    )
    seen = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.filter("up > 1 OR (up = 1 AND down = 1)").isEmpty()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` holds one link per row in its first two (long) columns; the
    direction does not matter, and repeated links, links of a node to
    itself and NULL ends add nothing.  Returns ``node, component`` for every
    node of a link between two different nodes, except the smallest node of
    each component (which is its own component).  An empty table gives an
    empty table.

    Alternating star contractions need about log(n) rounds whatever the
    diameter.  Each round is written to the shared work folder, so a lost
    executor costs one round at most.
    """
    folder = new_run_dir(spark, "components")
    first, second = (F.col(f"`{c}`").cast("long") for c in links.columns[:2])
    now = (
        links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"), first.alias("c"), second.alias("d"))
        .filter("c IS NOT NULL AND d IS NOT NULL AND a > b")
        .select("a", "b")
        .distinct()
    )
    step = 0
    while True:
        now.write.parquet(path := f"{folder}/{step}")
        now = spark.read.schema("a long, b long").parquet(path)
        if _is_done(now):
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        now = _small_star(_large_star(now))
        step += 1


def lowest_reachable(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Spread the smallest label along links between positions ``a`` and ``b``."""
    while True:
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        if (new == labels).all():
            return labels
        labels = new
