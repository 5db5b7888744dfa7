"""Profiles and trend reports on small hand-made trips, plus invariants on stored tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tripscope.operators import enrichment, profiles, summaries, trends
from tripscope.plans import bike, rides
from tripscope.schemas import RIDE_SCHEMA

TRIP_SCHEMA = "start_time timestamp_ntz, end_time timestamp_ntz, start_lat double, start_lng double, end_lat double, end_lng double"


def _trips(spark, starts, seconds=600):
    rows = [(s, s + timedelta(seconds=seconds), 40.7, -73.9, 40.8, -74.0) for s in starts]
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def test_total_of_no_trips_is_zero(spark):
    empty = spark.createDataFrame([], TRIP_SCHEMA)
    assert [tuple(r) for r in profiles.bike_count_total(empty).collect()] == [("Total number of records: ", 0)]
    table = profiles.bike_count_profiles_from_summary(summaries.bike_hourly_summary(empty))
    assert [tuple(r) for r in table.collect()] == [("total", "Total number of records: ", 0)]


def test_null_pickup_profiles(spark):
    ride = spark.createDataFrame([tuple([None] * len(RIDE_SCHEMA.fields))], RIDE_SCHEMA)
    enriched = enrichment.enrich_ride_trips(ride)
    assert [tuple(r) for r in profiles.ride_count_profile(enriched, "year").collect()] == [(None, 0)]
    assert [tuple(r) for r in profiles.ride_count_profile(enriched, "hour").collect()] == [(None, 1)]
    assert [tuple(r) for r in profiles.ride_count_profile(enriched, "hour_band").collect()] == [("21-24", 1)]


def test_yearly_rates_with_study_divisors(spark):
    starts = [datetime(2019, 2, 1) + timedelta(minutes=131 * i) for i in range(3330)]
    assert all(s.year == 2019 for s in starts)
    report = trends.volume_trend_yearly(trends.bike_trip_facts(_trips(spark, starts))).collect()
    assert [(r["year"], r["trips"], r["avg_monthly_trips"], r["avg_daily_trips"]) for r in report] == [(2019, 3330, 302, 10)]
    later = trends.volume_trend_yearly(trends.bike_trip_facts(_trips(spark, [datetime(2023, 5, 1)]))).collect()
    assert later[0]["avg_monthly_trips"] is None and later[0]["avg_daily_trips"] is None


def test_calendar_rates_count_real_months_and_days(spark):
    starts = [datetime(2019, 2, 1) + timedelta(minutes=131 * i) for i in range(3330)]
    r = trends.yearly_trip_rates_calendar(trends.bike_trip_facts(_trips(spark, starts))).collect()[0]
    last = max(starts)
    assert (r["months"], r["days"]) == (last.month - 1, (datetime(2019, last.month + 1, 1) - datetime(2019, 2, 1)).days)
    assert r["avg_daily_trips"] == 3330 // r["days"]


def test_daily_average_uses_latest_day_seen(spark):
    starts = [datetime(2021, 3, 1 + (i % 10), 8) for i in range(25)]
    r = trends.volume_trend_monthly(trends.bike_trip_facts(_trips(spark, starts))).collect()[0]
    assert (r["trips"], r["avg_daily_trips"]) == (25, 2)


def test_band_average_is_total_over_three(spark):
    starts = [datetime(2021, 3, d, 7) for d in range(1, 9)]
    r = trends.volume_trend_hour_band(trends.bike_trip_facts(_trips(spark, starts))).collect()[0]
    assert (r["hour_band"], r["trips"], r["avg_hourly_trips"]) == ("3. 6-9", 8, 2)


def test_minutes_floored_before_averaging(spark):
    t0 = datetime(2021, 3, 1, 8)
    rows = [(t0, t0 + timedelta(seconds=59), None, None, None, None), (t0, t0 + timedelta(seconds=119), None, None, None, None)]
    trips = spark.createDataFrame(rows, TRIP_SCHEMA)
    r = trends.duration_trend(trends.bike_trip_facts(trips), "yearly").collect()[0]
    assert (r["trips"], r["avg_duration_min"], r["max_duration_min"]) == (2, 0.5, 1)


def test_missing_month_is_skipped(spark):
    starts = [datetime(2021, 1, 1, 8)] * 2 + [datetime(2021, 3, 1, 8)] * 3
    report = trends.volume_trend_monthly(trends.bike_trip_facts(_trips(spark, starts))).collect()
    assert [(r["month"], r["avg_daily_trips"], r["change_pct"]) for r in report] == [(1, 2, None), (3, 3, 50.0)]


def test_profiles_sum_to_total_and_rollups_match_direct(spark, sf001):
    table = bike.bike_count_profiles(spark, sf001)
    total = table.filter("profile = 'total'").collect()[0]["trips"]
    sums = {r["profile"]: r["s"] for r in table.groupBy("profile").agg(F.sum("trips").alias("s")).collect()}
    assert all(v == total for v in sums.values())
    direct = {r["year_key"]: r["trips"] for r in bike.bike_count_by_year(spark, sf001).collect()}
    rolled = {r["key"]: r["trips"] for r in table.filter("profile = 'year'").collect()}
    assert direct == rolled


def test_suite_reports_equal_single_reports(spark, sf001):
    suite = bike.bike_volume_reports(spark, sf001).filter("report = 'monthly'").select(
        "year", "month", "trips", "avg_daily_trips", F.col("daily_change_pct").alias("change_pct")
    )
    single = bike.volume_trend_monthly(spark, sf001)
    assert sorted(map(tuple, suite.collect())) == sorted(map(tuple, single.collect()))


def test_ride_profiling_equals_single_profiles(spark, sf001):
    table = rides.ride_profiling(spark, sf001)
    single = rides.ride_count_by_year_company(spark, sf001)
    part = table.filter("profile = 'year_company'").select("year", "company", "trips")
    key = lambda r: (r[0] is not None, r[0] or 0, r[1] or "")
    assert sorted(map(tuple, part.collect()), key=key) == sorted(map(tuple, single.collect()), key=key)


def test_results_do_not_change_with_partitions_or_zone(spark, sf001):
    base = sorted(map(tuple, bike.volume_trend_monthly(spark, sf001).collect()))
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = sorted(map(tuple, bike.volume_trend_monthly(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
    assert base == other


def test_table_shape_counts_all_rides(spark, sf001):
    shape = rides.ride_table_shape(spark, sf001).collect()[0]
    assert shape["rows"] == rides.ride_history(spark, sf001).count()
    assert shape["columns"] == 14 and "hour_band" in shape["schema"]


def test_custom_divisors_and_dropping_the_shared_flag(spark, sf001):
    counts = spark.createDataFrame([(2030, 600), (2031, 10)], "year int, trips long")
    rated = {r["year"]: (r["avg_monthly_trips"], r["avg_daily_trips"]) for r in trends.yearly_trip_rates(counts, {2030: (6, 180)}).collect()}
    assert rated == {2030: (100, 3), 2031: (None, None)}
    slim = enrichment.enrich_ride_trips(rides.ride_history(spark, sf001), keep_shared_flag=False)
    assert "shared_request_flag" not in slim.columns and "shared_match_flag" in slim.columns
