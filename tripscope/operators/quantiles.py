"""Quantiles and distinct counts per group.

Exact medians are found from counts per value.  For the approximate ones
Spark's ``percentile_approx`` keeps a mergeable quantile summary per group
in each task and merges the summaries, so no group is ever sorted or
gathered in one place; its rank error is at most 1/accuracy of the group.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000


def quantiles_by(
    df: DataFrame,
    keys: list[str],
    value: str,
    probabilities: dict[str, float],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Exact row count and approximate quantiles of ``value`` per group of ``keys``.

    ``probabilities`` maps output column names to quantile levels.
    """
    names = list(probabilities)
    levels = [probabilities[n] for n in names]
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx(value, levels, accuracy).alias("_q"),
    )
    return agg.select(*keys, "trips", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_by(df: DataFrame, keys: list, values: list[str], name: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count and approximate number of distinct ``values`` tuples per group.

    HyperLogLog++ sketches are merged across tasks; ``rsd`` is the relative
    standard deviation of the estimate.
    """
    target: Column = F.struct(*values) if len(values) > 1 else F.col(values[0])
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(target, rsd).alias(name),
    )


def medians_by(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Row count (``trips``) and exact median of each of ``values`` per group of ``keys``.

    A median is the smallest value that at least half of the group's non-NULL
    values do not exceed; it is a double, and NULL when there are none.

    Equal values are counted before anything is sorted.  The counts are then
    looked through in two steps: first by whole numbers, to find the one in
    which the middle lies, then the values near that number only.  So neither
    step holds a busy group's values in memory or in one task.
    """
    # A constant beside the values counts all rows, those with NULLs included.
    measured = [F.struct(F.lit("").alias("_of"), F.lit(0.0).alias("_value"))] + [
        F.struct(F.lit(v).alias("_of"), F.col(v).cast("double").alias("_value")) for v in values
    ]
    group = [*keys, "_of"]
    counts = (
        df.select(*keys, F.inline(F.array(*measured)))
        .filter("_value IS NOT NULL")
        .groupBy(*group, "_value")
        .agg(F.count("*").alias("_n"))
        .withColumn("_whole", F.round("_value"))
    )
    middle = (F.col("_upto") * 2 >= F.col("_all")) & ((F.col("_upto") - F.col("_n")) * 2 < F.col("_all"))

    everything = Window.partitionBy(*group)
    whole = counts.groupBy(*group, "_whole").agg(F.sum("_n").alias("_n")).select(
        *group,
        "_whole",
        "_n",
        F.sum("_n").over(everything).alias("_all"),
        F.sum("_n").over(everything.orderBy("_whole")).alias("_upto"),
    )
    near = whole.filter(middle).select(
        *[F.col(c).alias(f"_{c}") for c in [*group, "_whole"]], "_all", (F.col("_upto") - F.col("_n")).alias("_below")
    )
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*group, "_whole"]])
    upto = F.col("_below") + F.sum("_n").over(everything.orderBy("_value"))
    found = counts.join(near, same).withColumn("_upto", upto).filter(middle)
    return found.groupBy(*keys).agg(
        F.max(F.when(F.col("_of") == "", F.col("_all"))).alias("trips"),
        *[F.max(F.when(F.col("_of") == v, F.col("_value"))).alias(v) for v in values],
    )
