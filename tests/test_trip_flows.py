"""Jobs on places, flows and costs of trips, against plain Python on rows made up for the tests."""

from __future__ import annotations

import csv
import glob
import json
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tripscope.operators import asof, bursts, fees, running, stations
from tripscope.operators.components import linked_groups
from tripscope.operators.quantiles import medians_by
from tripscope.operators.recovery import recover_trips
from tripscope.plans import bike, deliveries, history, rides

START = datetime(2021, 3, 1)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def test_trips_under_way_carry_over_days(spark):
    draw = random.Random(5)
    trips = [("a", at(m), at(m + draw.choice([0.5, 30, 60, 700]))) for m in draw.choices(range(0, 4000, 30), k=200)]
    # Days without any start or end, trips that begin or end at midnight, and fractions of a second.
    trips += [("b", at(10), at(5 * 1440)), ("b", at(10), at(1440)), ("b", at(5 * 1440), at(5 * 1440 + 0.00001))]
    got = running.most_under_way_daily(spark.createDataFrame(trips, "mode string, start_time timestamp_ntz, end_time timestamp_ntz"), ["mode"])

    want = {}
    for mode in "ab":
        own = [(s, e) for m, s, e in trips if m == mode]
        moments = {x for pair in own for x in pair} | {START + timedelta(days=d) for d in range(9)}
        for moment in sorted(moments):
            n = sum(s <= moment < e for s, e in own)
            key = mode, moment.date()
            if n > want.get(key, (0, 0))[0]:
                want[key] = n, moment
    started = Counter((m, s.date()) for m, s, _ in trips)
    assert {(r["mode"], r["trip_date"]): (r["peak_trips"], r["peak_time"]) for r in got.collect()} == want
    assert {(r["mode"], r["trip_date"]): r["trips_started"] for r in got.filter("trips_started > 0").collect()} == started


def test_a_trip_of_many_days_is_not_copied_per_day(spark):
    trips = spark.createDataFrame([("b", at(0), at(1440 * 3000))] * 3, "mode string, start_time timestamp_ntz, end_time timestamp_ntz")
    days = running.daily_stretches(trips.select("mode", F.col("start_time").alias("at"), F.lit(1).alias("net")), ["mode"], [])
    assert days.count() == 1
    found = running.most_under_way_daily(trips, ["mode"])
    assert (found.count(), found.agg(F.max("peak_trips"), F.sum("trips_started")).first()) == (3000, (3, 3))


def test_balance_counts_trips_at_one_moment_together(spark):
    here, there = (40.745, -73.985), (40.71, -74.0)
    trips = [(at(5), at(9), *here, *there), (at(1), at(5), *there, *here), (at(6), at(7), *here, None, None), (at(6), at(8), None, 1.0, *there)]
    table = spark.createDataFrame(trips, "start_time timestamp_ntz, end_time timestamp_ntz, start_lat double, start_lng double, end_lat double, end_lng double")
    found = {(r[0], r[1]): tuple(r[3:]) for r in running.area_balance_daily(table).collect()}
    assert found == {(40.75, -73.99): (2, 1, -1, 1), (40.71, -74.0): (1, 2, 1, 1)}


@pytest.mark.parametrize("seed", [1, 2])
def test_medians_equal_sorted_values(spark, seed):
    draw = random.Random(seed)
    # One group holds most rows; values tie and lie close together.
    rows = [(draw.choice([None, "busy", "busy", "busy", "b"]), draw.choice([None, -1.5, 0.2, 0.25, 0.3, 7.0, draw.random()])) for _ in range(900)]
    rows.append(("empty", None))
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)

    def middle(values):
        values = sorted(v for v in values if v is not None)
        return values[math.ceil(len(values) / 2) - 1] if values else None

    found = medians_by(spark.createDataFrame(rows, "k string, v double"), ["k"], ["v"])
    assert {r["k"]: (r["trips"], r["v"]) for r in found.collect()} == {k: (len(v), middle(v)) for k, v in groups.items()}


def test_last_event_before_each_moment(spark):
    draw = random.Random(3)
    moments = {(draw.choice([1, 1, 1, 2, 3]), at(draw.randrange(0, 20000, 10))) for _ in range(300)}
    events = [(draw.choice([1, 1, 2]), at(draw.randrange(3000, 9000, 10))) for _ in range(200)]
    shape = "zone int, at timestamp_ntz"
    found = asof.last_before(spark.createDataFrame(sorted(moments), shape), spark.createDataFrame(events, shape), "zone", "at", "last")
    want = {(z, t): max((e for ez, e in events if ez == z and e < t), default=None) for z, t in moments}
    assert {(r["zone"], r["at"]): r["last"] for r in found.collect()} == want


def test_bursts_stay_whole_over_midnight(spark):
    draw = random.Random(9)
    starts = [1430, 1434, 1439, 1440, 1445, 1450.1, 2880, 2884.9] + draw.choices(range(3000, 9000), k=900)
    # A burst that lasts for days.
    starts += range(20000, 24000, 5)
    table = spark.createDataFrame([(at(m), 40.7, -74.0) for m in starts] + [(at(0), None, 1.0)], "start_time timestamp_ntz, start_lat double, start_lng double")
    want = []
    for moment in sorted(map(at, starts)):
        if want and moment - want[-1][1] <= timedelta(minutes=5):
            want[-1][1:] = moment, want[-1][2] + 1
        else:
            want.append([moment, moment, 1])
    assert sorted([r["burst_start"], r["burst_end"], r["trips"]] for r in bursts.demand_bursts(table).collect()) == want


def metres(a, b):
    (lat_a, lng_a), (lat_b, lng_b) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("origin", [(40.7, -74.0), (0.0, 180.0), (90.0, 0.0)])
def test_stations_equal_a_comparison_of_all_points(spark, origin):
    draw = random.Random(int(origin[0]))
    degree = 1 / 111_195
    points = [(origin[0] - draw.random() * 1500 * degree, origin[1] + draw.uniform(-900, 900) * degree) for _ in range(250)]
    # A crowded spot, and a chain with steps of just under and just over the limit.
    points += [(origin[0] - (2000 + draw.random() * 40) * degree, origin[1]) for _ in range(60)]
    points += [(origin[0] - (3000 + step) * degree, origin[1]) for step in (0, 99.9, 199.8, 300.0, 399.9)]
    points = [(lat, lng - 360 if lng > 180 else lng) for lat, lng in points]
    trips = Counter(draw.choices(points, k=900)) + Counter(points)

    head = {p: p for p in trips}

    def top(p):
        while head[p] != p:
            p = head[p]
        return p

    for a in trips:
        for b in trips:
            if a < b and metres(a, b) <= 100:
                head[top(a)] = top(b)
    groups = defaultdict(list)
    for p in trips:
        groups[top(p)].append(p)
    want = {}
    for own in groups.values():
        busiest = min(own, key=lambda p: (-trips[p], p))
        want |= {p: (trips[p], *busiest, sum(trips[q] for q in own)) for p in own}
    table = spark.createDataFrame([p for p, n in trips.items() for _ in range(n)] + [(None, 1.0)], "start_lat double, start_lng double")
    assert {(r[0], r[1]): tuple(r)[2:] for r in stations.start_stations(spark, table).collect()} == want


def test_long_chains_become_one_group(spark, scratch):
    nodes = spark.range(300).withColumnRenamed("id", "node")
    links = spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    heads = linked_groups(spark, nodes, links, f"{scratch}/groups").collect()
    assert {r["node"]: r["head"] for r in heads} == {n: 0 if n <= 200 else n for n in range(300)}
    # Few rounds, whatever the length of the chain.
    assert len(glob.glob(f"{scratch}/groups/moved-*")) < 8


def parsed(line):
    """Fields of one line by a plain reading, or None for a broken quote."""
    line, fields = line.removesuffix("\r"), []
    while True:
        if line.startswith('"'):
            end = 1
            while (end := line.find('"', end)) >= 0 and line[end + 1 : end + 2] == '"':
                end += 2
            if end < 0 or line[end + 1 : end + 2] not in ("", ","):
                return None
            text, line = line[1:end].replace('""', '"'), line[end + 1 :]
        else:
            text, comma, rest = line.partition(",")
            line = comma + rest
        fields.append(text)
        if not line:
            return fields
        line = line[1:]


def test_quoted_fields_equal_a_plain_reading(spark):
    from tripscope.functions.lines import quoted_fields

    draw = random.Random(11)
    lines = ["".join(draw.choices('",,a"\r\n é', k=draw.randrange(12))) for _ in range(5000)]
    # Made-up long lines: one field, many fields, and a quote that never closes.
    lines += ['"' + '""' * 50000 + '"', "," * 50000, '"' + "a," * 50000, "x" * 100000]
    table = spark.createDataFrame([(line,) for line in lines], "value string")
    found = table.select("value", quoted_fields(F.regexp_replace("value", r"\r\z", "")).alias("fields")).collect()
    assert all(r["fields"] == parsed(r["value"]) for r in found)
    well_formed = next(csv.reader(['a,"b ""c"", d",,']))
    assert parsed('a,"b ""c"", d",,') == well_formed


def test_recovered_and_still_rejected_lines(spark, sf001, scratch):
    found = bike.recover_bike_rejects(spark, sf001, scratch + "/out")
    want = Counter()
    for r in bike.bike_line_rejects(spark, sf001).collect():
        f = parsed(r["value"])
        if f and len(f) in (13, 15):
            times = []
            for text in (f[2:4] if len(f) == 13 else f[1:3]):
                whole, point, digits = text.rpartition(".")
                text = whole if point and digits.isascii() and digits.isdigit() else text
                try:
                    times.append(datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if len(text) == 19 else None)
                except ValueError:
                    times.append(None)
            if None not in times and times[1] > times[0]:
                places = [f[i].strip() for i in ((8, 9, 10, 11) if len(f) == 13 else (5, 6, 9, 10))]
                want[r["source_file"], r["line_no"], r["reject_reason"], *times, *[float(p) if p else None for p in places]] += 1
    assert want and Counter(map(tuple, found.collect())) == want
    quarantine = spark.read.parquet(scratch + "/out/lines/recovered=false")
    assert quarantine.count() + found.count() == bike.bike_line_rejects(spark, sf001).count()
    assert quarantine.filter("reject_reason IS NULL OR value IS NULL").isEmpty()
    assert spark.read.csv(scratch + "/out/trips").count() == found.count()
    assert "Python" not in recover_trips(bike.bike_line_rejects(spark, sf001))._jdf.queryExecution().toString()


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_fee_estimates_beat_a_constant_and_can_be_reused(spark, request, tables, scratch):
    folder = request.getfixturevalue(tables)
    found = rides.estimate_ride_fees(spark, folder, scratch + "/first")
    later = rides.ride_history(spark, folder).filter("pickup_datetime >= '2022-01-01'")
    assert found.count() == later.count()
    assert found.filter("estimated_fee IS NULL OR isnan(estimated_fee)").isEmpty()
    (report,) = [json.loads(line) for path in glob.glob(scratch + "/first/errors/*.json") for line in open(path)]
    assert report["ratio"] <= 0.7 and report["rides"] == found.count()
    again = rides.estimate_ride_fees(spark, folder, scratch + "/second", model_path=scratch + "/first/model")
    assert not glob.glob(scratch + "/second/model")
    assert found.exceptAll(again).isEmpty()


def test_fees_of_unknown_rides_fall_back(spark):
    shape = "pickup_datetime timestamp_ntz, pulocationid long, dolocationid long, trip_miles double, company string, total_fee double"
    # A dollar and two a mile; zone 1 to 9 costs five more.
    known = [(at(0), 1, 2, float(m), "Uber", 1.0 + 2 * m) for m in (1, 3, 8, 20) for _ in range(9)]
    known += [(at(0), 1, 9, 3.0, "Lyft", 12.0)] * 5
    asked = [(at(9), 1, 2, 5.0, "Lyft", 0.0), (at(9), 1, 9, 5.0, "Uber", 0.0), (at(9), 7, 7, 400.0, "New", 0.0), (at(9), 7, 7, None, None, 0.0)]
    model = fees.learn_fees(spark.createDataFrame(known, shape), least_rides=5)
    asked = spark.createDataFrame(asked, shape)
    found = sorted(round(r["estimated_fee"], 6) for r in fees.estimate_fees(asked, model).collect())
    assert found == [11.0, 12.0, 16.0, 801.0]
    nothing = fees.learn_fees(spark.createDataFrame(known, shape).limit(0))
    assert {r["estimated_fee"] for r in fees.estimate_fees(asked, nothing).collect()} == {0.0}


def test_history_is_replaced_as_a_whole(spark, sf0001, scratch, monkeypatch):
    store = scratch + "/history"
    first = history.build_trip_history(spark, sf0001, store)
    rows = Counter(map(tuple, first.collect()))
    assert set(r["source"] for r in first.select("source").distinct().collect()) == {"bike_lines", "bike_archives", "ride_trips", "ride_trips_legacy"}
    assert Counter(map(tuple, history.build_trip_history(spark, sf0001, store).collect())) == rows

    def stop(*args):
        raise RuntimeError("stopped before the counts")

    monkeypatch.setattr(history, "_store_counts", stop)
    with pytest.raises(RuntimeError):
        history.build_trip_history(spark, sf0001, store)
    assert Counter(map(tuple, history.read_trip_history(spark, store).collect())) == rows
    assert len(glob.glob(store + "/*/trips")) == 3
    counts = [json.loads(line) for path in glob.glob(store + "/*/counts/*.json") for line in open(path)]
    assert len(counts) == 8 and all(c["records_read"] == c["records_stored"] + c["records_rejected"] for c in counts)
    bikes = bike.clean_trips(spark, sf0001).select("start_time", "end_time")
    kept = first.filter("source = 'bike_lines'").select("start_time", "end_time")
    assert kept.exceptAll(bikes).isEmpty() and kept.count() == bikes.count()
    with pytest.raises(FileNotFoundError):
        history.read_trip_history(spark, scratch + "/none")


def test_deliveries_can_be_loaded_again_and_in_any_order(spark, odd, scratch):
    everything = rides.reconcile_ride_layouts(spark, odd).withColumn("delivery_month", F.lit("202001"))
    march = everything.limit(40).withColumn("delivery_month", F.lit("202003"))
    store = scratch + "/store"
    deliveries.load_deliveries(spark, march, store)
    first = deliveries.load_deliveries(spark, everything, store)
    assert first.count() == everything.distinct().count()
    assert first.filter("delivery_month != '202001'").isEmpty()
    again = deliveries.load_deliveries(spark, march, store)
    assert again.exceptAll(first).isEmpty() and again.count() == first.count()
    assert deliveries.delivered_copies(spark, store).agg(F.sum("copies")).first()[0] == everything.count() + march.count()
