"""Shared preparation of vector columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL, not zero, all components finite."""
    values = vector.cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(values, lambda x: x != 0), F.lit(False))


def spread(name: str, parts: Column | str, seed: int) -> Column:
    """An even part number from 0 for each row, by a hash of its id."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(name)), F.col(parts) if isinstance(parts, str) else parts).cast("int")


def with_all_parts(rows: DataFrame, name: str, parts: str) -> DataFrame:
    """Each row once for every part number from 0 to ``parts`` - 1."""
    return rows.withColumn(name, F.explode(F.sequence(F.lit(0), (F.col(parts) - 1).cast("int"))))
