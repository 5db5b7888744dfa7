"""Centroid clusters against a full comparison in plain Python numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripscope.llm import clusters


def expected(vectors, scale, k, rounds):
    points = {i: [math.floor(scale * x) for x in v] for i, v in vectors}
    order = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centres = [points[i] for i in order[:k]]

    def assign():
        return {
            i: min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centres)) for i, p in points.items()
        }

    for _ in range(rounds):
        nearest = assign()
        for number in range(len(centres)):
            own = [points[i] for i, (_, n) in nearest.items() if n == number]
            if own:
                centres[number] = [sum(column) // len(own) for column in zip(*own)]
    return {i: (n, d, centres[n]) for i, (d, n) in assign().items()}


@pytest.mark.parametrize("k", [1, 5, 16])
def test_clusters_equal_a_full_comparison(spark, k):
    rng = np.random.default_rng(k)
    # Few distinct values, so that many distances tie.
    vectors = [(i, np.round(rng.normal(size=4) * 3).tolist()) for i in range(400)]
    rows = spark.createDataFrame([(i, v, "x") for i, v in vectors], "id long, v array<double>, cluster string")
    found = clusters.cluster_vectors(spark, rows.repartition(5), "id", "v", dims=4, scale=1, centroids=k, pivots=3)
    want = expected(vectors, 1, k, 3)
    total = sum(d for _, d, _ in want.values())
    for row in found.collect():
        number, distance, centre = want.pop(row["id"])
        assert (row["cluster"], row["distance"], row["centroid"], row["inertia"]) == (number, distance, centre, total)
    assert not want


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [0.5, -0.5]), (1, [0.5, -0.5]), (None, [1.0, 1.0]), (2, None), (3, [1.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0])]
    table = spark.createDataFrame(rows, "id long, v array<float>")
    found = clusters.cluster_vectors(spark, table, "id", "v", dims=2)
    assert sorted((r["id"] or 0, r["distance"]) for r in found.collect()) == [(0, 0), (1, 0), (1, 0)]
    assert clusters.cluster_vectors(spark, table.filter("id > 1"), "id", "v", dims=2).count() == 0


def test_digest(spark):
    row = spark.range(1).select(clusters.components_digest(F.array(F.lit(3), F.lit(-4))).alias("d")).first()
    assert row["d"] == hashlib.sha256(b"3,-4").hexdigest()
