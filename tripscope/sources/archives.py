"""Zipped monthly bike exports: listing and unpacking inside Spark tasks.

Archives are read where they are stored, as binary rows; each task opens
its own archives with ``zipfile`` and streams their CSV members out as
text lines in bounded batches, so no archive is unpacked to a local disk
and no member is ever held whole as text.
"""

from __future__ import annotations

import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tripscope.sources.workspace import path_exists

UNPACKED_SCHEMA = (
    "path string, member string, line_no long, value string, readable boolean, error string"
)
BATCH_ROWS = 65536


def month_range(first: str, last: str) -> list[str]:
    """Months ``first`` to ``last`` inclusive, each written yyyyMM."""
    y, m = int(first[:4]), int(first[4:6])
    end = (int(last[:4]), int(last[4:6]))
    out = []
    while (y, m) <= end:
        out.append(f"{y:04d}{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def read_monthly_archives(spark: SparkSession, folder: str, first: str, last: str) -> DataFrame:
    """The ``yyyyMM-*.csv.zip`` archives of months ``first`` to ``last`` as binary rows.

    One glob names exactly the wanted months, so other months are never
    listed or opened.  Spark packs files into tasks by size; an archive
    larger than one task's share still forms a single row, so archives
    must stay under 2 GiB.  A folder without a matching archive gives an
    empty table; a folder that does not exist is an error.
    """
    months = ",".join(month_range(first, last))
    pattern = f"{folder.rstrip('/')}/{{{months}}}-*.csv.zip"
    try:
        return spark.read.format("binaryFile").load(pattern)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND" or not path_exists(spark, folder):
            raise
        return spark.createDataFrame([], "path string, modificationTime timestamp, length long, content binary")


def is_trip_member(name: str) -> bool:
    """A CSV member that is not macOS resource-fork junk."""
    return name.endswith(".csv") and not name.startswith("__MACOSX/")


def _frame(path, members, numbers, values, readable=True, error=None) -> pd.DataFrame:
    n = len(values)
    return pd.DataFrame(
        {
            "path": [path] * n,
            "member": members,
            "line_no": pd.array(numbers, dtype="Int64"),
            "value": values,
            "readable": [readable] * n,
            "error": [error] * n,
        }
    )


def unpack_archive(path: str, content: bytes, batch_rows: int = BATCH_ROWS) -> Iterator[pd.DataFrame]:
    """Status row, then the lines of one archive's CSV members.

    The first frame is the archive's status row (member and line NULL).
    An archive that is not a complete, readable zip (bad directory, bad
    member data or checksum, an encrypted member or an unknown compression)
    yields only its status row.  Members are split
    at '\\n' only; carriage returns stay in the text, and the empty piece
    after a final newline is not a line.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        bad = archive.testzip()
        if bad is not None:
            raise zipfile.BadZipFile(f"checksum mismatch in member {bad}")
    except (zipfile.BadZipFile, zipfile.LargeZipFile, EOFError, OSError, ValueError, RuntimeError, zlib.error) as exc:
        yield _frame(path, [None], [None], [None], readable=False, error=f"{type(exc).__name__}: {exc}")
        return
    yield _frame(path, [None], [None], [None])
    for info in archive.infolist():
        if info.is_dir() or not is_trip_member(info.filename):
            continue
        numbers: list[int] = []
        values: list[str] = []
        with archive.open(info) as member:
            for number, raw in enumerate(member, start=1):
                if raw.endswith(b"\n"):
                    raw = raw[:-1]
                numbers.append(number)
                values.append(raw.decode("utf-8", errors="replace"))
                if len(values) >= batch_rows:
                    yield _frame(path, [info.filename] * len(values), numbers, values)
                    numbers, values = [], []
        if values:
            yield _frame(path, [info.filename] * len(values), numbers, values)


def _unpack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield from unpack_archive(path, bytes(content))


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Lines and status rows of binary archive rows ``(path, content)``.

    Output columns: path, member, line_no, value, readable, error.  Each
    archive gives one status row (member NULL) telling whether it could be
    read, followed by one row per line of its trip members.
    """
    # The unpacking code travels with the task, so executors need only
    # Python's standard library and pandas, not this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return archives.select("path", "content").mapInPandas(_unpack_partition, UNPACKED_SCHEMA)


def archive_lines(unpacked: DataFrame) -> DataFrame:
    """The line rows of unpacked archives: path, member, line_no, value."""
    return unpacked.filter(F.col("member").isNotNull()).select("path", "member", "line_no", "value")


def unreadable_archives(unpacked: DataFrame) -> DataFrame:
    """Archives that could not be read, with the error seen."""
    return unpacked.filter(~F.col("readable")).select("path", "error")
