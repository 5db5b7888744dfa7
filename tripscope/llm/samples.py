"""Bounded samples of documents for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(documents: DataFrame, id_column: str, text_column: str, most: int) -> DataFrame:
    """All documents, or about ``most`` of them.

    They are drawn by a hash of id and text: the same ones whatever the file
    layout, and a text that fills many rows is drawn as often as its share.
    """
    step = max(1, -(-documents.count() // most))
    return documents.filter(F.pmod(F.xxhash64(f"`{id_column}`", f"`{text_column}`"), F.lit(step)) == 0)
