"""Derived columns: durations, calendar parts, bands, company, fees, change."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tripscope.functions.calendar import (
    calendar_parts,
    duration_minutes,
    duration_seconds,
    indexed_hour_band,
    period_keys,
    plain_hour_band,
)
from tripscope.functions.change import percent_change
from tripscope.functions.rides import company_of, total_fee


def _minutes(spark, pairs, zone=None):
    df = spark.createDataFrame(pairs, "s timestamp_ntz, e timestamp_ntz")
    return [r[0] for r in df.select(duration_minutes(F.col("s"), F.col("e"), zone)).collect()]


def test_minutes_are_floored(spark):
    base = datetime(2021, 5, 1, 12, 0, 0)
    ends = [datetime(2021, 5, 1, 12, 0, 59), datetime(2021, 5, 1, 12, 1, 0), datetime(2021, 5, 1, 12, 1, 59),
            datetime(2021, 5, 1, 11, 59, 30)]
    assert _minutes(spark, [(base, e) for e in ends]) == [0, 1, 1, -1]


def test_times_are_cut_to_whole_seconds_first(spark):
    pair = (datetime(2021, 5, 1, 0, 0, 0, 900000), datetime(2021, 5, 1, 0, 1, 0, 100000))
    assert _minutes(spark, [pair]) == [1]
    before_epoch = (datetime(1969, 12, 31, 23, 59, 59, 500000), datetime(1970, 1, 1, 0, 0, 0))
    df = spark.createDataFrame([before_epoch], "s timestamp_ntz, e timestamp_ntz")
    assert df.select(duration_seconds(F.col("s"), F.col("e"))).collect()[0][0] == 1


def test_zone_gives_elapsed_time_across_daylight_saving(spark):
    pair = (datetime(2021, 3, 14, 1, 50), datetime(2021, 3, 14, 3, 10))
    assert _minutes(spark, [pair]) == [80]
    assert _minutes(spark, [pair], "America/New_York") == [20]


def test_minutes_do_not_depend_on_session_zone(spark):
    pair = (datetime(2021, 3, 14, 2, 30), datetime(2021, 3, 14, 3, 10))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        in_ny = _minutes(spark, [pair])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert in_ny == _minutes(spark, [pair]) == [40]


def test_calendar_parts_and_keys(spark):
    df = spark.createDataFrame([(datetime(2021, 2, 7, 9, 5, 3),)], "t timestamp_ntz")
    parts = df.select(*[c.alias(n) for n, c in calendar_parts(F.col("t")).items()]).collect()[0]
    assert (parts["year"], parts["month"], parts["day"], parts["weekday"], parts["hour"]) == (2021, 2, 7, 1, 9)
    keys = df.select(*[c.alias(n) for n, c in period_keys(F.col("t")).items()]).collect()[0]
    assert tuple(keys) == ("2021", "02", "2021-02", "09")


def test_hour_bands(spark):
    df = spark.createDataFrame([(h,) for h in [0, 2, 3, 23, None]], "h int")
    got = df.select(indexed_hour_band(F.col("h")), plain_hour_band(F.col("h"))).collect()
    assert [r[0] for r in got] == ["1. 0-3", "1. 0-3", "2. 3-6", "8. 21-24", "2. 3-6"]
    assert [r[1] for r in got] == ["0-3", "0-3", "3-6", "21-24", "21-24"]


def test_company_names(spark):
    df = spark.createDataFrame([(c,) for c in ["HV0003", "HV0005", "hv0003", None, " HV0003", "HV0004"]], "c string")
    got = [r[0] for r in df.select(company_of(F.col("c"))).collect()]
    assert got == ["Uber", "Lyft", "Others", "Others", "Others", "Others"]


def test_total_fee_treats_null_as_zero(spark):
    cols = ["base_passenger_fare", "tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee", "tips"]
    schema = ", ".join(f"{c} double" for c in cols)
    df = spark.createDataFrame([(10.0, None, 0.25, 1.0, 2.75, None, 2.0), (None,) * 7], schema)
    assert [r[0] for r in df.select(total_fee()).collect()] == [16.0, 0.0]


def test_percent_change_rules(spark):
    values = [10, 15, 0, 5, None, 7]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v long")
    got = [r["c"] for r in df.select("i", percent_change("v", ["i"]).alias("c")).orderBy("i").collect()]
    assert got == [None, 50.0, -100.0, None, 0.0, None]
