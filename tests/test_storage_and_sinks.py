"""Stored outputs: file layouts, round trips, month upserts and schema checks."""

from __future__ import annotations

import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows
from tripscope.plans import bike, rides
from tripscope.plans.storage import load_delivery, read_store
from tripscope.sources.bike import read_clean_trips
from tripscope.sources.rides import MissingColumnsError, read_ride_trips
from tripscope.sources.sinks import read_report_csv, write_clean_trips, write_counts_tsv, write_report_csv


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _part_files(folder: str, suffix: str) -> list[str]:
    return sorted(glob.glob(os.path.join(folder, f"part-*{suffix}")))


def test_clean_trip_csv_is_sorted_headerless_and_round_trips(spark, sf001, scratch):
    trips = bike.clean_trips(spark, sf001)
    path = os.path.join(scratch, "trips")
    write_clean_trips(trips, path)
    lines = [line for f in _part_files(path, ".csv") for line in open(f).read().splitlines()]
    assert len(lines) == trips.count()
    assert not lines[0].startswith("start_time")
    fields = [line.split(",") for line in lines]
    assert all(len(f) == 6 and len(f[0]) == 19 and len(f[1]) == 19 for f in fields)
    keys = [(f[0], f[1]) for f in fields]
    assert keys == sorted(keys)
    assert any(f[4] == "" and f[5] == "" for f in fields)
    assert_same_rows(_rows(read_clean_trips(spark, path)), _rows(trips))


def test_clean_trip_reader_ignores_a_tab_ending_the_line(spark, scratch):
    # Made-up records in the older stored layout, each line ending in a tab.
    path = os.path.join(scratch, "old.csv")
    with open(path, "w") as f:
        f.write("2021-02-01 08:00:00,2021-02-01 08:10:30,40.7,-73.9,40.8,-73.9\t\n")
        f.write("2021-02-01 09:00:00,2021-02-01 09:10:30,40.7,-73.9,,\t\n")
    rows = _rows(read_clean_trips(spark, path))
    assert rows[0][5] == -73.9 and rows[1][4] is None and rows[1][5] is None


def test_report_csv_has_one_file_with_header_and_refuses_existing(spark, sf001, scratch):
    report = bike.volume_trend_monthly(spark, sf001, out_dir=scratch)
    files = _part_files(os.path.join(scratch, "report"), ".csv")
    assert len(files) == 1
    text = open(files[0]).read().splitlines()
    assert text[0] == "year,month,trips,avg_daily_trips,change_pct"
    assert len(text) == report.count() + 1
    with pytest.raises(Exception):
        write_report_csv(report, os.path.join(scratch, "report"), ["year", "month"])


def test_counts_file_is_tab_separated_in_key_order(spark, sf001, scratch):
    bike.bike_count_profiles(spark, sf001, out_dir=scratch)
    for profile in ("total", "year", "month", "year_month", "hour"):
        files = _part_files(os.path.join(scratch, profile), ".csv")
        assert len(files) == 1
        rows = [line.split("\t") for line in open(files[0]).read().splitlines()]
        assert [r[0] for r in rows] == sorted(r[0] for r in rows)
    total = open(_part_files(os.path.join(scratch, "total"), ".csv")[0]).read()
    assert total.startswith("Total number of records: \t")
    counts = spark.createDataFrame([("b", 2), ("a", 1)], "k string, n long")
    write_counts_tsv(counts, os.path.join(scratch, "plain"), "k")
    assert open(_part_files(os.path.join(scratch, "plain"), ".csv")[0]).read() == "a\t1\nb\t2\n"


def test_enriched_store_is_partitioned_by_month(spark, sf001, scratch):
    stored = rides.enrich_ride_trips(spark, sf001, out_dir=scratch)
    months = glob.glob(os.path.join(scratch, "rides", "year=*", "month=*"))
    assert len(months) >= 40
    assert_same_rows(_rows(stored), _rows(rides.enriched_rides(spark, sf001)))


def test_upsert_replaces_only_touched_months_and_is_idempotent(spark, sf001, scratch):
    legacy = os.path.join(sf001, "ride_trips_legacy.parquet")
    current = os.path.join(sf001, "ride_trips.parquet")
    table = pq.read_table(current)
    half = table.num_rows // 2
    early, late = os.path.join(scratch, "early.parquet"), os.path.join(scratch, "late.parquet")
    pq.write_table(table.slice(0, half), early)
    pq.write_table(table.slice(half), late)
    store = os.path.join(scratch, "store")
    for delivery in (legacy, early, late, early):
        load_delivery(spark, store, delivery)
    assert_same_rows(_rows(read_store(spark, store)), _rows(rides.enriched_rides(spark, sf001)))


def test_load_finishes_a_stopped_replacement(spark, sf001, scratch, monkeypatch):
    from tripscope.plans import storage

    table = pq.read_table(os.path.join(sf001, "ride_trips.parquet"))
    half = table.num_rows // 2
    first, second = os.path.join(scratch, "first.parquet"), os.path.join(scratch, "second.parquet")
    pq.write_table(table.slice(0, half), first)
    pq.write_table(table.slice(half), second)
    store = os.path.join(scratch, "stopped")
    load_delivery(spark, store, first)
    monkeypatch.setattr(storage, "_swap_in", lambda *_: (_ for _ in ()).throw(InterruptedError()))
    with pytest.raises(InterruptedError):
        load_delivery(spark, store, second)
    monkeypatch.undo()
    # The replacement had already taken away one month's stored rows.
    pickup = next(t for t in table["pickup_datetime"].slice(half).to_pylist() if t)
    os.rename(os.path.join(store, "rides", f"year={pickup.year}", f"month={pickup.month}"), os.path.join(scratch, "taken"))
    load_delivery(spark, store, second)
    both = rides.enrichment.enrich_ride_trips(read_ride_trips(spark, os.path.join(sf001, "ride_trips.parquet")))
    assert_same_rows(_rows(read_store(spark, store)), _rows(both))


def test_every_file_of_a_delivery_is_checked(spark, sf001, scratch):
    # The second file of a made-up delivery lacks two fee columns.
    table = pq.read_table(os.path.join(sf001, "ride_trips.parquet")).slice(0, 10)
    folder = os.path.join(scratch, "delivery")
    os.makedirs(folder)
    pq.write_table(table, os.path.join(folder, "a.parquet"))
    pq.write_table(table.drop_columns(["tolls", "tips"]), os.path.join(folder, "b.parquet"))
    with pytest.raises(MissingColumnsError, match="b.parquet"):
        read_ride_trips(spark, folder)


def test_report_csv_gives_every_text_back(spark, scratch):
    # Made-up flags that a CSV file could change.
    flags = ["", None, "Y", " Y ", "a\nb", "a\r\nb", "a\rb", "\n", "\\N", "\\\\N", "\\N\n", "\\", "a\\", 'say "Y"', '"', '\\"', "a,b", ",", "#", "é\t"]
    report = spark.createDataFrame([(flag, n) for n, flag in enumerate(flags)], "flag string, n int")
    path = os.path.join(scratch, "report")
    write_report_csv(report, path, ["n"])
    assert_same_rows(_rows(read_report_csv(spark, path, report.schema)), _rows(report))


def test_clean_bike_trips_of_an_empty_table(spark, sf001, scratch):
    pq.write_table(pq.read_table(os.path.join(sf001, "bike_lines.parquet")).slice(0, 0), os.path.join(scratch, "bike_lines.parquet"))
    assert bike.clean_bike_trips(spark, scratch).count() == 0


def test_counting_trips_parses_no_coordinates(spark, sf001):
    plan = bike.profiles.bike_count_total(bike.clean_trips(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1 and "start_lat" not in plan


def test_fee_outliers_match_plain_python(spark, sf001):
    groups: dict[tuple, list[float]] = {}
    for r in rides.enriched_rides(spark, sf001).select("year", "month", "company", "total_fee").collect():
        groups.setdefault(tuple(r)[:3], []).append(r["total_fee"])
    expected = []
    for key, fees in groups.items():
        limit = sorted(fees)[-(-99 * len(fees) // 100) - 1]
        expected += [(*key, "negative" if fee < 0 else "high", fee, limit) for fee in fees if fee < 0 or fee > limit]
    found = rides.ride_fee_outliers_monthly(spark, sf001)
    assert_same_rows([tuple(r)[:6] for r in found.collect()], expected)


def test_missing_required_column_fails(spark, scratch):
    # A made-up delivery without the tolls column.
    path = os.path.join(scratch, "bad.parquet")
    pq.write_table(pa.table({"hvfhs_license_num": ["HV0003"], "pickup_datetime": [None]}), path)
    with pytest.raises(MissingColumnsError):
        read_ride_trips(spark, path)


def test_single_file_clean_csv_keeps_the_sort(spark, sf001, scratch):
    trips = bike.clean_trips(spark, sf001)
    path = os.path.join(scratch, "one")
    write_clean_trips(trips, path, single_file=True)
    files = _part_files(path, ".csv")
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert len(lines) == trips.count()
    assert [line[:39] for line in lines] == sorted(line[:39] for line in lines)


def test_many_ride_files_need_no_more_jobs_than_one(spark, odd, scratch):
    rides = spark.read.parquet(f"{odd}/ride_trips.parquet").limit(50).repartition(50)
    rides.write.option("maxRecordsPerFile", 1).parquet(f"{scratch}/many rides")
    spark.sparkContext.setJobGroup("footers", "column checks")
    found = read_ride_trips(spark, f"{scratch}/many rides")
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("footers")
    spark.sparkContext.setJobGroup("", "")
    assert len(found.inputFiles()) >= 20 and len(jobs) <= 1
