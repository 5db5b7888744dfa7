"""Line cleaning rules, one hand-made line per rule.

All lines below are made up for the test.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tripscope.operators import cleaning

# (line, expected outcome)
CASES = [
    ("A,x,2021-02-01 08:00:00,2021-02-01 08:10:30,x,x,x,x,40.7,-73.9,40.8,-74.0,x", "kept"),
    ("A,x,2021-02-01 08:00:00,2021-02-01 08:10:30,x,x,x,x,40.7,-73.9,40.8,-74.0,x", "kept"),
    ('-5,"2019-12-31 23:59:30.9000","2020-01-01 00:00:29.1000",x,x,40.7,-73.9,x,x,40.8,-74.0,x,x,x,x', "kept"),
    ("A,x,2021-02-01 08:00:00,2021-02-01 08:00:01,x,x,x,x,40.7,-73.9,,,x", "kept"),
    ("A,x,2021-02-01 08:00:00,2021-02-01 08:10:30.5,x,x,x,x,1,2,3,4,x", "kept"),
    ("A,x,2021-02-01 08:00:00,2021-02-01 08:00:00,x,x,x,x,1,2,3,4,x", "non_positive_duration"),
    ("A,x,2021-11-07 01:50:00,2021-11-07 01:10:00,x,x,x,x,1,2,3,4,x", "non_positive_duration"),
    ('1,"2019-02-01 08:00:00.1000","2019-02-01 08:00:00.9000",x,x,1,2,x,x,3,4,x,x,x,x', "non_positive_duration"),
    ('"tripduration","starttime","stoptime",x,x,x,x,x,x,x,x,x,x,x,x', "header"),
    ("stride,x,2021-02-01 08:00:00,2021-02-01 08:10:30,x,x,x,x,1,2,3,4,x", "header"),
    ("A,x,2021-02-01 08:00:00,2021-02-01 08:10:30,x,x,x,x,1,2,3,4,", "field_count"),
    ('A,x,2021-02-01 08:00:00,2021-02-01 08:10:30,"a,b",x,x,x,1,2,3,4,x', "field_count"),
    ('A,x,2021-02-01 08:00:00,2021-02-01 08:10:30,"a,b",x,"c,d",x,1,2,3,4,x', "bad_timestamp"),
    ("A,x,2021-02-01 08:00:00.5,2021-02-01 08:10:30.5,x,x,x,x,1,2,3,4,x", "bad_timestamp"),
    ("9,2019-02-01 08:00:00.1000,2019-02-01 08:00:09.1000,x,x,1,2,x,x,3,4,x,x,x,x", "bad_timestamp"),
    ("A,x,2021-02-30 08:00:00,2021-02-30 08:10:30,x,x,x,x,1,2,3,4,x", "bad_timestamp"),
    ("A,x,2021-02-01 24:00:00,2021-02-02 00:10:30,x,x,x,x,1,2,3,4,x", "bad_timestamp"),
    ("A,x,2021-02,2021-02-01 08:10:30,x,x,x,x,1,2,3,4,x", "bad_timestamp"),
    ("A,x,2021-02-01 08:00:00,2021-02-01 08:10:30,x,x,x,x,1,2,3,4,x\r", "kept"),
    ("A,x,2021-02-01 08:00:00,2021-02-01 08:10:30,x,x,x,x,1,2,3,4,\r", "kept"),
    ("A,x,2021-02-01 08:00:00,2021-02-01 08:10:30,x,x,x,x,1,2,3,4,x,\r", "field_count"),
    ("A,x,2021-02-01 08:00:00,2021-02-01 08:10:30,x,x,x,x,1,2,3,4,x,,,", "kept"),
    ("", "field_count"),
    (",,,,", "field_count"),
    ("junk", "field_count"),
]


@pytest.fixture()
def classified(spark):
    rows = [("202102-test.csv", i + 1, line) for i, (line, _) in enumerate(CASES)]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, value string")
    return cleaning.classify_bike_lines(lines)


def test_each_line_gets_its_first_failing_rule(classified):
    got = {r["line_no"]: r["outcome"] for r in classified.select("line_no", "outcome").collect()}
    assert [got[i + 1] for i in range(len(CASES))] == [want for _, want in CASES]


def test_kept_rows_carry_parsed_times_and_coordinates(classified):
    kept = {r["line_no"]: r for r in classified.filter("reject_reason IS NULL").collect()}
    first = kept[1]
    assert first["start_time"] == datetime(2021, 2, 1, 8, 0, 0)
    assert first["end_time"] == datetime(2021, 2, 1, 8, 10, 30)
    assert (first["start_lat"], first["start_lng"], first["end_lat"], first["end_lng"]) == (40.7, -73.9, 40.8, -74.0)
    legacy = kept[3]
    assert legacy["start_time"] == datetime(2019, 12, 31, 23, 59, 30)
    assert legacy["end_time"] == datetime(2020, 1, 1, 0, 0, 29)
    undocked = kept[4]
    assert undocked["end_lat"] is None and undocked["end_lng"] is None
    cut = kept[5]
    assert cut["end_time"] == datetime(2021, 2, 1, 8, 10, 30)


def test_repeated_lines_are_kept_once_each(spark):
    line = CASES[0][0]
    lines = spark.createDataFrame([("f.csv", 1, line), ("f.csv", 1, line), ("f.csv", 2, line)], "source_file string, line_no long, value string")
    assert cleaning.clean_bike_trips(lines).count() == 3


def test_kept_plus_rejected_equal_input(classified):
    kept = cleaning.kept_trips(classified).count()
    rejected = cleaning.rejected_lines(classified).count()
    assert kept + rejected == len(CASES)


def test_outcome_counts_always_has_five_rows(spark, classified):
    counts = {r["outcome"]: r["lines"] for r in cleaning.outcome_counts(classified).collect()}
    assert set(counts) == {"kept", "field_count", "header", "bad_timestamp", "non_positive_duration"}
    assert sum(counts.values()) == len(CASES)
    empty = spark.createDataFrame([], "source_file string, line_no long, value string")
    zero = cleaning.outcome_counts(cleaning.classify_bike_lines(empty)).collect()
    assert len(zero) == 5 and all(r["lines"] == 0 for r in zero)


def test_coordinates_are_trimmed_and_checked(spark):
    # Made-up coordinate texts.
    texts = [" 40.5", "40.5\t", "", "abc", "1d", "NaN", "-73.", ".5", "1e2", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from tripscope.functions.lines import parse_coordinate

    got = [r[0] for r in df.select(parse_coordinate(F.col("t"))).collect()]
    assert got == [40.5, 40.5, None, None, None, None, -73.0, 0.5, 100.0, None]


def test_strict_mode_fails_on_bad_time(spark):
    lines = spark.createDataFrame([("f.csv", 1, CASES[15][0])], "source_file string, line_no long, value string")
    with pytest.raises(Exception):
        cleaning.clean_bike_trips(lines, strict=True).collect()


def test_layout_census_counts(spark):
    rows = [("f.csv", i, line) for i, (line, _) in enumerate(CASES)]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, value string")
    r = cleaning.layout_census(lines).collect()[0]
    assert r["lines"] == len(CASES)
    assert r["current_lines"] + r["legacy_lines"] + r["other_lines"] == r["lines"]
    assert r["header_lines"] == 2


def test_reconciliation_fails_when_lines_go_missing(spark, scratch):
    import os

    from tripscope.plans.bike import LineCountMismatch, reconcile_outcomes

    rows = [("f.csv", i + 1, line) for i, (line, _) in enumerate(CASES)]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, value string")
    staged = cleaning.classify_bike_lines(lines)
    reconcile_outcomes(spark, lines, staged, os.path.join(scratch, "ok"))
    with pytest.raises(LineCountMismatch):
        reconcile_outcomes(spark, lines, staged.filter("line_no > 1"), os.path.join(scratch, "short"))
