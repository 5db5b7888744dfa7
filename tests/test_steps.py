"""Single-step jobs: each stage agrees with the whole pipeline it is part of."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tripscope.plans import bike, steps
from tripscope.sources.bike import read_trip_lines
from tripscope.sources.workspace import work_root


def test_line_steps_account_for_every_line(spark, sf001):
    lines = bike.bike_lines(spark, sf001).count()
    assert steps.split_fields(spark, sf001).count() == lines
    layouts = {r["layout"]: r["n"] for r in steps.detect_layout(spark, sf001).groupBy("layout").agg(F.count("*").alias("n")).collect()}
    census = bike.bike_layout_census(spark, sf001).agg(F.sum("current_lines"), F.sum("legacy_lines"), F.sum("other_lines"), F.sum("header_lines")).collect()[0]
    assert (layouts.get("current", 0), layouts.get("legacy", 0), layouts.get(None, 0)) == tuple(census)[:3]
    headers = census[3]
    assert steps.drop_header_lines(spark, sf001).count() == lines - headers
    union = steps.union_trip_layouts(spark, sf001).count()
    assert union == census[0] + census[1] - headers
    texts = [r["value"] for r in steps.split_fields(spark, sf001).join(bike.bike_lines(spark, sf001), ["source_file", "line_no"]).select("value").distinct().collect()]
    kept = {r["value"] for r in steps.filter_delimited_lines(spark, sf001).select("value").distinct().collect()}
    assert kept == {t for t in texts if len(t.rstrip(",").split(",")) >= 2}


def test_positive_duration_step_equals_cleaning(spark, sf001):
    assert steps.filter_positive_duration(spark, sf001).count() == bike.clean_trips(spark, sf001).count()


def test_sort_and_preview(spark, sf001):
    rows = [tuple(r) for r in steps.sort_trips(spark, sf001).collect()]
    key = lambda r: tuple((v is not None, v) for v in r)
    assert rows == sorted(rows, key=key)
    assert [tuple(r) for r in steps.preview_rows(spark, sf001).collect()] == rows[:5]


def test_report_steps_equal_the_report(spark, sf001):
    stepwise = sorted(map(tuple, steps.sort_report(spark, sf001).collect()))
    report = sorted(map(tuple, bike.volume_trend_monthly(spark, sf001).collect()))
    assert stepwise == report


def test_sink_steps_write_the_expected_files(spark, sf001):
    counts = [r["value"] for r in steps.write_counts_tsv(spark, sf001).collect()]
    assert all(len(v.split("\t")) == 2 for v in counts)
    report = [r["value"] for r in steps.write_report_csv(spark, sf001).collect()]
    assert "year,month,trips,avg_daily_trips,change_pct" in report
    stored = steps.write_trips_parquet(spark, sf001)
    assert stored.count() == steps.add_hour_band(spark, sf001).count()
    assert set(steps.drop_unused_columns(spark, sf001).columns) == {
        "pickup_datetime", "trip_miles", "shared_request_flag", "shared_match_flag"
    }


def test_read_trip_lines_names_each_file(spark, scratch):
    # Two made-up export files.
    for name, text in [("202103-a.csv", "h1,h2\nx,1\n"), ("202104-b.csv", "h1,h2\ny,2\nz,3\n")]:
        with open(os.path.join(scratch, name), "w") as f:
            f.write(text)
    rows = sorted(tuple(r) for r in read_trip_lines(spark, os.path.join(scratch, "*.csv")).collect())
    assert rows == [("202103-a.csv", "h1,h2"), ("202103-a.csv", "x,1"), ("202104-b.csv", "h1,h2"),
                    ("202104-b.csv", "y,2"), ("202104-b.csv", "z,3")]
    assert work_root(spark) and glob.glob(os.path.join(scratch, "*.csv"))


def test_union_of_separate_layout_tables(spark):
    from tripscope.operators import columns

    # Made-up lines, one table per layout.
    cur = spark.createDataFrame([("c.csv", 1, "A,x,2021-02-01 08:00:00,2021-02-01 08:10:30,x,x,x,x,1,2,3,4,x")], "source_file string, line_no long, value string")
    leg = spark.createDataFrame([("l.csv", 1, '5,"2019-02-01 08:00:00.1","2019-02-01 08:05:00.2",x,x,5,6,x,x,7,8,x,x,x,x')], "source_file string, line_no long, value string")
    parts = [columns.project_current_layout(columns.split_fields(cur)), columns.project_legacy_layout(columns.split_fields(leg))]
    both = columns.union_trip_layouts(*parts).select("source_file", "start_lat", "end_lng").collect()
    assert sorted(map(tuple, both)) == [("c.csv", "1", "4"), ("l.csv", "5", "8")]
    mixed = columns.project_trip_fields(columns.split_fields(cur.unionByName(leg))).select("source_file", "start_lat", "end_lng")
    assert sorted(map(tuple, mixed.collect())) == [("c.csv", "1", "4"), ("l.csv", "5", "8")]


def test_previous_period_values(spark):
    from tripscope.operators.trends import add_previous_period

    rows = spark.createDataFrame([(2021, 2, 7), (2020, 12, 5), (2021, 1, None)], "year int, month int, trips int")
    out = add_previous_period(rows, "trips", ["year", "month"]).orderBy("year", "month").collect()
    assert [r["previous_trips"] for r in out] == [None, 5, None]
