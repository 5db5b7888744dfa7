"""Approximate quantiles and distinct counts, checked against exact values."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripscope.functions.calendar import duration_minutes, indexed_hour_band
from tripscope.plans import bike, rides


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def _rank_ok(values: list, got, q: float) -> bool:
    """``got`` is a value whose rank is within 0.01 n of ceil(q n)."""
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    lo = max(1, math.floor(target - 0.01 * n))
    hi = min(n, math.ceil(target + 0.01 * n))
    return got in s[lo - 1 : hi]


def test_bike_band_quantiles(spark, tables):
    trips = bike.clean_trips(spark, tables)
    exact = trips.select(
        indexed_hour_band(F.hour("start_time")).alias("band"),
        duration_minutes(F.col("start_time"), F.col("end_time")).alias("m"),
    ).toPandas()
    result = bike.bike_duration_quantiles_by_band(spark, tables).collect()
    groups = exact.groupby("band")["m"].apply(list).to_dict()
    assert {r["hour_band"] for r in result} == set(groups)
    for r in result:
        values = groups[r["hour_band"]]
        assert r["trips"] == len(values)
        assert _rank_ok(values, r["p50_duration_min"], 0.5)
        assert _rank_ok(values, r["p95_duration_min"], 0.95)


def test_ride_month_quantiles(spark, tables):
    enriched = rides.enriched_rides(spark, tables).filter("duration_min IS NOT NULL")
    exact = enriched.select("year", "month", "duration_min").toPandas()
    groups = exact.groupby(["year", "month"])["duration_min"].apply(list).to_dict()
    result = rides.ride_duration_quantiles_monthly(spark, tables).collect()
    assert len(result) == len(groups)
    for r in result:
        values = groups[(r["year"], r["month"])]
        assert r["trips"] == len(values)
        for col, q in (("p50_min", 0.5), ("p90_min", 0.9), ("p99_min", 0.99)):
            assert _rank_ok(values, r[col], q)


def test_company_fee_quantiles(spark, tables):
    exact = rides.enriched_rides(spark, tables).select("company", "total_fee").toPandas()
    groups = exact.groupby("company")["total_fee"].apply(list).to_dict()
    for r in rides.ride_fee_quantiles_by_company(spark, tables).collect():
        values = groups[r["company"]]
        assert r["trips"] == len(values)
        assert _rank_ok(values, r["p50_fee"], 0.5)
        assert _rank_ok(values, r["p95_fee"], 0.95)


def test_distinct_zone_pairs_within_five_percent(spark, tables):
    history = rides.ride_history(spark, tables).filter("pickup_datetime IS NOT NULL")
    exact = history.select(
        F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month"), "pulocationid", "dolocationid"
    ).toPandas()
    pairs = exact.groupby(["year", "month"]).apply(
        lambda g: pd.Series({"n": len(g), "pairs": len(set(zip(g.pulocationid, g.dolocationid)))}),
        include_groups=False,
    )
    for r in rides.ride_distinct_zone_pairs_monthly(spark, tables).collect():
        want = pairs.loc[(r["year"], r["month"])]
        assert r["trips"] == want["n"]
        assert abs(r["zone_pairs"] - want["pairs"]) <= 0.05 * want["pairs"]
