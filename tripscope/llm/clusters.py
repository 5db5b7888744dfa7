"""Clusters around centroids, with most distances ruled out by a pivot table.

Every vector's distances to a few fixed pivots are measured once and stored
beside it.  In each round the centroids' distances to the same pivots give,
by the triangle inequality, a lower bound for every vector and centroid;
only centroids whose bound does not exceed the best distance found so far
are measured exactly.

Vectors are whole numbers, so distances, sums and centroids are exact and
do not depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.sources.workspace import new_run_dir

#: Larger components could make a squared distance exceed a signed 64-bit number.
LARGEST = 2**27
#: Relative allowance for rounding in the square roots of the bounds.
SLACK = 1e-9


def whole_components(vector: Column, scale: int, dims: int) -> Column:
    """Components times ``scale``, rounded down; NULL unless there are ``dims``, all finite."""
    values = vector.cast("array<double>")
    usable = (F.size(values) == dims) & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(values, lambda x: F.floor(x * scale)))


def squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number points to one of them."""
    apart = points - centre
    return np.einsum("ij,ij->i", apart, apart)


def nearest_centroids(points: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every point (ties: the smaller number) and its squared distance.

    ``to_pivots`` holds the squared distances of the points to the pivots.
    """
    reach = np.sqrt(to_pivots)
    bounds = np.empty((len(centroids), len(points)))
    for number, centroid in enumerate(centroids):
        offsets = np.abs(reach - np.sqrt(squared_distances(pivots, centroid)))
        bounds[number] = offsets.max(axis=1, initial=0) - SLACK * (1 + reach.max(axis=1, initial=0))
    best = np.full(len(points), np.iinfo(np.int64).max)
    nearest = np.full(len(points), len(centroids))
    # Each point starts with its most promising centroid, which rules out most others.
    first = bounds.argmin(axis=0)
    for only_first in (True, False):
        for number, centroid in enumerate(centroids):
            open_ = first == number if only_first else (first != number) & (bounds[number] <= np.sqrt(best))
            rows = np.flatnonzero(open_)
            found = squared_distances(points[rows], centroid)
            closer = (found < best[rows]) | ((found == best[rows]) & (number < nearest[rows]))
            best[rows[closer]], nearest[rows[closer]] = found[closer], number
    return nearest, best


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    return np.array(column.tolist(), np.int64).reshape(-1, width)


def _moved(spark: SparkSession, table: DataFrame, pivots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the rounded-down mean of its vectors; empty ones stay."""
    dims = centroids.shape[1]

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            points = _matrix(frame["point"], dims)
            nearest, _ = nearest_centroids(points, _matrix(frame["to_pivots"], len(pivots)), pivots, centroids)
            for number in np.unique(nearest):
                own = points[nearest == number]
                yield pd.DataFrame({"cluster": [number], "n": [len(own)], "sums": [own.sum(axis=0)]})

    parts = table.select("point", "to_pivots").mapInPandas(add_up, "cluster int, n long, sums array<long>")
    # One row per cluster and dimension comes back, however many vectors there are.
    total = (
        parts.select("cluster", "n", F.posexplode("sums").alias("dim", "part"))
        .groupBy("cluster", "dim")
        .agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
        .collect()
    )
    moved = centroids.copy()
    for row in total:
        moved[row["cluster"], row["dim"]] = int(row["total"]) // row["n"]
    return moved


def cluster_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    id_column: str,
    vector_column: str,
    dims: int = 64,
    scale: int = 64,
    centroids: int = 16,
    rounds: int = 3,
    pivots: int = 8,
    seed: int = 1,
) -> DataFrame:
    """Every vector's cluster after ``rounds`` rounds of assigning vectors and moving centroids.

    Components count as ``floor(scale * x)``.  The vectors with the smallest
    SHA-256 of ``seed:id`` are the first centroids, and the first few of
    these the pivots.  Returns the id column, ``cluster``, ``distance``
    (squared, to the final centroid), ``cluster_inertia`` and ``inertia``
    (its sums over the cluster and over all) and ``centroid`` (components).

    Vectors that are NULL, have other than ``dims`` components or hold NULL or
    non-finite ones are left out.  Repeated rows each count and return; equal
    ids are ordered by their vectors.  With fewer vectors than ``centroids``
    each starts as one; none at all give an empty table.  Other columns are not
    read.  A scaled component beyond 2^27 stops the job, as its distances may
    not fit 64 bits.
    """
    folder = new_run_dir(spark, "clusters")
    points = vectors.select(
        F.col(f"`{id_column}`").alias("id"), whole_components(F.col(f"`{vector_column}`"), scale, dims).alias("point")
    ).filter("point IS NOT NULL")
    too_large = F.exists("point", lambda x: F.abs(x) > LARGEST)
    points = points.withColumn("point", F.when(too_large, F.raise_error(F.lit("a vector component is too large"))).otherwise(F.col("point")))

    order = F.sha2(F.concat_ws(":", F.lit(seed), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(order, "point").limit(centroids).collect()
    if not first:
        shape = "cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
        return spark.createDataFrame([], f"`{id_column}` {points.schema['id'].dataType.simpleString()}, {shape}")
    centres = np.array([row["point"] for row in first], np.int64)
    fixed = centres[:pivots]

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = _matrix(frame["point"], dims)
            frame["to_pivots"] = list(np.stack([squared_distances(own, pivot) for pivot in fixed], axis=1))
            yield frame

    table_shape = f"id {points.schema['id'].dataType.simpleString()}, point array<long>, to_pivots array<long>"
    points.mapInPandas(measure, table_shape).write.parquet(f"{folder}/table")
    table = spark.read.schema(table_shape).parquet(f"{folder}/table")
    for _ in range(rounds):
        centres = _moved(spark, table, fixed, centres)

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            nearest, distance = nearest_centroids(
                _matrix(frame["point"], dims), _matrix(frame["to_pivots"], len(fixed)), fixed, centres
            )
            yield pd.DataFrame({"id": frame["id"], "cluster": nearest, "distance": distance})

    result_shape = f"id {points.schema['id'].dataType.simpleString()}, cluster int, distance long"
    table.mapInPandas(assign, result_shape).write.parquet(f"{folder}/assigned")
    assigned = spark.read.schema(result_shape).parquet(f"{folder}/assigned")
    spread = {row["cluster"]: int(row["total"]) for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    clusters = spark.createDataFrame(
        [(number, total, sum(spread.values()), centres[number].tolist()) for number, total in spread.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return assigned.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def components_digest(components: Column) -> Column:
    """Lowercase-hex SHA-256 of whole-number components joined by commas."""
    return F.sha2(F.array_join(components.cast("array<string>"), ","), 256)
