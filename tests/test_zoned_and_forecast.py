"""Zoned elapsed minutes and the volume forecast, against plain Python."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import numpy as np

from tripscope.operators import forecast
from tripscope.plans import compare, rides

NY = ZoneInfo("America/New_York")


def _instant(t: datetime) -> datetime:
    """Local New York time as an instant: gaps move forward, repeats take the first."""
    t = t.replace(microsecond=0)
    first = t.replace(tzinfo=NY, fold=0)
    if first.astimezone(timezone.utc).astimezone(NY).replace(tzinfo=None) != t:
        first = (t + timedelta(hours=1)).replace(tzinfo=NY, fold=0)
    return first.astimezone(timezone.utc)


def test_zoned_minutes_match_python(spark, sf001):
    for r in rides.ride_elapsed_minutes_zoned(spark, sf001).collect():
        p, d = r["pickup_datetime"], r["dropoff_datetime"]
        if p is None or d is None:
            assert r["elapsed_min"] is None
            continue
        secs = (_instant(d) - _instant(p)).total_seconds()
        assert r["elapsed_min"] == math.floor(secs / 60)


def test_zoned_minutes_across_changes(spark):
    from tripscope.operators.enrichment import elapsed_minutes_zoned

    pairs = [
        (datetime(2021, 3, 14, 1, 50), datetime(2021, 3, 14, 3, 10)),
        (datetime(2021, 3, 14, 2, 30), datetime(2021, 3, 14, 3, 40)),
        (datetime(2021, 11, 7, 1, 30), datetime(2021, 11, 7, 1, 20)),
        (datetime(2021, 11, 7, 0, 50), datetime(2021, 11, 7, 2, 10)),
    ]
    df = spark.createDataFrame(pairs, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    got = [r["elapsed_min"] for r in elapsed_minutes_zoned(df).collect()]
    assert got == [20, 10, -10, 140]


def test_forecast_matches_numpy(spark):
    months = [(2020 + (m // 12), m % 12 + 1) for m in range(30)]
    trips = [int(1000 + 20 * i + (150 if mo in (6, 7) else 0)) for i, (_, mo) in enumerate(months)]
    rows = [("s", y, mo, n) for (y, mo), n in zip(months, trips)] + [("s", 2037, 1, 5), ("s", None, None, 2)]
    history = spark.createDataFrame(rows, "series string, year int, month int, trips long")
    out = forecast.forecast_monthly_volume(history, (2020, 1), (2022, 12), horizon=3).collect()
    t = np.array([y * 12 + mo - 1 for y, mo in months], dtype=float)
    slope, intercept = np.polyfit(t, np.array(trips, dtype=float), 1)
    ratio = {}
    for (y, mo), n, ti in zip(months, trips, t):
        ratio.setdefault(mo, []).append(n / (intercept + slope * ti))
    assert [(r["year"], r["month"]) for r in out] == [(2022, 7), (2022, 8), (2022, 9)]
    for r in out:
        ti = r["year"] * 12 + r["month"] - 1
        trend = intercept + slope * ti
        assert math.isclose(r["trend_trips"], trend, rel_tol=1e-6)
        assert math.isclose(r["seasonal_factor"], float(np.mean(ratio[r["month"]])), rel_tol=1e-6)
        assert r["forecast_trips"] == max(0, round(trend * float(np.mean(ratio[r["month"]]))))
        assert (r["history_months"], r["outside_months"], r["outside_trips"]) == (30, 2, 7)


def test_forecast_keeps_tiny_months(spark):
    # The last month has a thousandth of the usual trips, as in a shutdown.
    rows = [("s", 2021, m, 1000) for m in range(1, 12)] + [("s", 2021, 12, 1)]
    history = spark.createDataFrame(rows, "series string, year int, month int, trips long")
    out = forecast.forecast_monthly_volume(history, (2021, 1), (2021, 12), horizon=1).collect()
    assert [(r["year"], r["month"], r["history_months"], r["outside_months"]) for r in out] == [(2022, 1, 12, 0)]


def test_forecast_job_covers_both_series(spark, sf001):
    out = compare.ride_monthly_volume_forecast(spark, sf001).collect()
    assert {r["series"] for r in out} == {"bike", "ride"}
    assert all(r["forecast_trips"] >= 0 for r in out)
