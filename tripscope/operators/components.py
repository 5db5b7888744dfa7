"""Groups of linked things, found by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def linked_groups(spark: SparkSession, nodes: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``head``, the smallest node it can reach over ``links`` (columns ``a`` and ``b``).

    Every node starts as its own head.  In each round heads that are linked
    pass the smallest one on, and every node then takes its head's head, so
    the rounds grow with the logarithm of the longest chain.  Each round is
    stored under ``folder``.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    heads = nodes.select("node", F.col("node").alias("head"))
    heads.write.parquet(f"{folder}/0")
    step = 0
    while True:
        heads = spark.read.schema(heads.schema).parquet(f"{folder}/{step}")
        of_a = heads.select(F.col("node").alias("a"), F.col("head").alias("head_a"))
        of_b = heads.select(F.col("node").alias("b"), F.col("head").alias("head_b"))
        smaller = both.join(of_a, "a").join(of_b, "b").filter("head_b < head_a").groupBy("head_a").agg(F.min("head_b").alias("next"))
        smaller.write.parquet(f"{folder}/smaller-{step}")
        smaller = spark.read.schema(smaller.schema).parquet(f"{folder}/smaller-{step}")
        if smaller.isEmpty():
            return heads
        moved = heads.join(smaller.withColumnRenamed("head_a", "head"), "head", "left").select("node", F.coalesce("next", "head").alias("head"))
        moved.write.parquet(f"{folder}/moved-{step}")
        moved = spark.read.schema(moved.schema).parquet(f"{folder}/moved-{step}")
        further = moved.select(F.col("node").alias("head"), F.col("head").alias("next"))
        step += 1
        moved.join(further, "head").select("node", F.col("next").alias("head")).write.parquet(f"{folder}/{step}")
