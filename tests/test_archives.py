"""Unpacking zipped exports, against Python's zipfile read by hand.

Archives built here are made up for the test.
"""

from __future__ import annotations

import io
import os
import zipfile

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.utils import AnalysisException

from tests.helpers import assert_same_rows
from tripscope.plans import archives, bike
from tripscope.sources.archives import month_range, read_monthly_archives, unpack_archives

HEADER = "ride_id,rideable_type,started_at,ended_at,a,b,c,d,start_lat,start_lng,end_lat,end_lng,member_casual"
TRIP = "ABC,classic,2021-03-01 08:00:00,2021-03-01 08:10:00,a,b,c,d,40.7,-73.9,40.8,-74.0,member"


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def _expected_lines(path: str, content: bytes) -> list[tuple]:
    out = []
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        if z.testzip() is not None:
            return []
    except zipfile.BadZipFile:
        return []
    for name in z.namelist():
        if not name.endswith(".csv") or name.startswith("__MACOSX/"):
            continue
        pieces = z.read(name).decode("utf-8", errors="replace").split("\n")
        if pieces and pieces[-1] == "":
            pieces = pieces[:-1]
        out += [(path, name, i + 1, v) for i, v in enumerate(pieces)]
    return out


def test_unpack_made_up_archives(spark):
    good = _zip(
        {
            "202103-a_1.csv": f"{HEADER}\r\n{TRIP}\r\n".encode(),
            "202103-a_2.csv": f"{HEADER}\n{TRIP}\n\n{TRIP}".encode(),
            "__MACOSX/._202103-a.csv": b"\x00\x05\x16\x07\xff\xfe junk",
            "notes.txt": b"not a trip file\n",
            "empty.csv": b"",
        }
    )
    truncated = good[: len(good) // 2]
    rows = [("/landing/202103-a.csv.zip", good), ("/landing/202104-b.csv.zip", truncated), ("/landing/x.zip", b"")]
    df = spark.createDataFrame(rows, "path string, content binary")
    unpacked = unpack_archives(df).collect()
    status = {r["path"]: r["readable"] for r in unpacked if r["member"] is None}
    assert status == {"/landing/202103-a.csv.zip": True, "/landing/202104-b.csv.zip": False, "/landing/x.zip": False}
    lines = [(r["path"], r["member"], r["line_no"], r["value"]) for r in unpacked if r["member"] is not None]
    expected = [x for p, c in rows for x in _expected_lines(p, c)]
    assert sorted(lines) == sorted(expected)
    assert ("/landing/202103-a.csv.zip", "202103-a_1.csv", 2, TRIP + "\r") in lines
    assert ("/landing/202103-a.csv.zip", "202103-a_2.csv", 3, "") in lines
    assert max(n for _, m, n, _ in lines if m == "202103-a_2.csv") == 4


def test_unpack_stored_archives_matches_zipfile(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "bike_archives.parquet")).to_pylist()
    expected = [x for r in table for x in _expected_lines(r["path"], r["content"])]
    got = [tuple(r) for r in archives.unpack_bike_archives(spark, sf001).collect()]
    assert sorted(got) == sorted(expected)


def test_clean_archives_matches_reference_sql_on_unpacked_lines(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "bike_archives.parquet")).to_pylist()
    lines = pd.DataFrame(
        [(p, n, v) for r in table for (p, _, n, v) in _expected_lines(r["path"], r["content"])],
        columns=["source_file", "line_no", "value"],
    )
    con = duckdb.connect()
    con.register("bike_lines", lines)
    expected = con.sql(bike.CLEAN_BIKE_TRIPS_SQL).fetchall()
    got = [tuple(r) for r in archives.clean_bike_archives(spark, sf001).collect()]
    assert_same_rows(got, expected)


def test_archive_outcomes_add_up(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "bike_archives.parquet")).to_pylist()
    result = {r["path"]: r for r in archives.bike_archive_outcomes(spark, sf001).collect()}
    assert set(result) == {r["path"] for r in table}
    for r in table:
        out = result[r["path"]]
        lines = _expected_lines(r["path"], r["content"])
        assert out["lines"] == len(lines)
        assert out["kept"] + out["field_count"] + out["header"] + out["bad_timestamp"] + out["non_positive_duration"] == out["lines"]
        if not out["readable"]:
            assert out["lines"] == 0


def test_month_range_listing(spark, scratch):
    for month in ["202101", "202102", "202103", "202105"]:
        with open(os.path.join(scratch, f"{month}-bikeshare-tripdata_1.csv.zip"), "wb") as f:
            f.write(_zip({f"{month}.csv": f"{HEADER}\n{TRIP}\n".encode()}))
    assert month_range("202111", "202202") == ["202111", "202112", "202201", "202202"]
    listed = read_monthly_archives(spark, scratch, "202102", "202104").select("path").collect()
    assert sorted(os.path.basename(r["path"])[:6] for r in listed) == ["202102", "202103"]
    assert read_monthly_archives(spark, scratch, "201901", "201902").count() == 0
    with pytest.raises(AnalysisException):
        read_monthly_archives(spark, os.path.join(scratch, "mistyped"), "202102", "202104")


def test_encrypted_archive_gives_only_its_status_row(spark):
    good = _zip({"a.csv": f"{HEADER}\n{TRIP}\n".encode()})
    # Made up: the same archive with its members marked as encrypted.
    locked = bytearray(good)
    locked[6] |= 1
    locked[good.rindex(b"PK\x01\x02") + 8] |= 1
    rows = spark.createDataFrame([("good.zip", bytearray(good)), ("locked.zip", locked)], "path string, content binary")
    out = unpack_archives(rows).collect()
    assert sorted((r["path"], r["readable"], r["line_no"]) for r in out if r["line_no"] is None) == [("good.zip", True, None), ("locked.zip", False, None)]
    assert sum(r["line_no"] is not None for r in out) == 2
