"""Streaming jobs: results equal the batch jobs across stops, restarts and replays."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tripscope.plans import bike, rides
from tripscope.schemas import RIDE_SCHEMA
from tripscope.streaming import bike as bike_streams
from tripscope.streaming import rides as ride_streams
from tripscope.streaming.common import run_to_end


def _split_table(src: str, folder: str, parts: int) -> list[str]:
    """Write the rows of one stored table as ``parts`` files, returned in order."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _forget_last_commit(checkpoint: str) -> None:
    """Make the last finished batch look unfinished, as after a crash before its commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_lines_stream_survives_restart_and_replay(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    parts = _split_table(os.path.join(sf001, "bike_lines.parquet"), os.path.join(scratch, "all"), 4)
    os.makedirs(landing)
    for p in parts[:2]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    out = os.path.join(scratch, "out")
    run_to_end(bike_streams.start_clean_bike_lines(spark, landing, out, max_files_per_trigger=1))
    _forget_last_commit(os.path.join(out, "_checkpoint"))
    for p in parts[2:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    run_to_end(bike_streams.start_clean_bike_lines(spark, landing, out, max_files_per_trigger=1))
    assert_same_rows(_rows(bike_streams.stored_stream_trips(spark, out)), _rows(bike.clean_trips(spark, sf001)))
    rejects = spark.read.parquet(os.path.join(out, "rejects")).count()
    assert rejects == bike.bike_line_rejects(spark, sf001).count()


def test_monthly_counts_stream_survives_restart(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    parts = _split_table(os.path.join(sf001, "bike_lines.parquet"), os.path.join(scratch, "all"), 3)
    os.makedirs(landing)
    out = os.path.join(scratch, "out")
    for p in parts:
        os.link(p, os.path.join(landing, os.path.basename(p)))
        run_to_end(bike_streams.start_bike_monthly_counts(spark, landing, out, max_files_per_trigger=1))
    _forget_last_commit(os.path.join(out, "_checkpoint"))
    run_to_end(bike_streams.start_bike_monthly_counts(spark, landing, out, max_files_per_trigger=1))
    got = _rows(bike_streams.stored_monthly_counts(spark, out))
    want = _rows(bike.volume_trend_monthly(spark, sf001).select("year", "month", "trips"))
    assert sorted(got) == sorted(want)


def test_enrich_stream_survives_restart(spark, sf001, scratch):
    legacy = _split_table(os.path.join(sf001, "ride_trips_legacy.parquet"), os.path.join(scratch, "legacy"), 2)
    current_all = _split_table(os.path.join(sf001, "ride_trips.parquet"), os.path.join(scratch, "current_all"), 3)
    current = os.path.join(scratch, "current")
    os.makedirs(current)
    out = os.path.join(scratch, "out")
    sources = [os.path.dirname(legacy[0]), current]
    os.link(current_all[0], os.path.join(current, "a.parquet"))
    run_to_end(ride_streams.start_enrich_ride_trips(spark, sources, out, max_files_per_trigger=1))
    for i, p in enumerate(current_all[1:]):
        os.link(p, os.path.join(current, f"b{i}.parquet"))
    run_to_end(ride_streams.start_enrich_ride_trips(spark, sources, out, max_files_per_trigger=1))
    assert_same_rows(_rows(ride_streams.stored_enriched_rides(spark, out)), _rows(rides.enriched_rides(spark, sf001)))


def test_dedupe_stream_drops_late_copies(spark, sf001, scratch):
    legacy = os.path.join(scratch, "legacy")
    current = os.path.join(scratch, "current")
    _split_table(os.path.join(sf001, "ride_trips_legacy.parquet"), legacy, 2)
    parts = _split_table(os.path.join(sf001, "ride_trips.parquet"), os.path.join(scratch, "current_all"), 2)
    os.makedirs(current)
    out = os.path.join(scratch, "out")
    os.link(parts[0], os.path.join(current, "a.parquet"))
    run_to_end(ride_streams.start_dedupe_ride_trips(spark, [legacy, current], out, max_files_per_trigger=1))
    os.link(parts[1], os.path.join(current, "b.parquet"))
    # The first delivery arrives again, late, under another name.
    os.link(parts[0], os.path.join(current, "c.parquet"))
    _forget_last_commit(os.path.join(out, "_checkpoint"))
    run_to_end(ride_streams.start_dedupe_ride_trips(spark, [legacy, current], out, max_files_per_trigger=1))
    assert not os.path.exists(os.path.join(out, "_checkpoint", "state"))
    assert_same_rows(_rows(ride_streams.stored_distinct_rides(spark, out)), _rows(rides.dedupe_ride_trips(spark, sf001)))


def test_hourly_counts_stream_updates_late_rows(spark, sf001, scratch):
    legacy = os.path.join(scratch, "legacy")
    current = os.path.join(scratch, "current")
    _split_table(os.path.join(sf001, "ride_trips_legacy.parquet"), legacy, 1)
    parts = _split_table(os.path.join(sf001, "ride_trips.parquet"), os.path.join(scratch, "current_all"), 3)
    os.makedirs(current)
    out = os.path.join(scratch, "out")
    for i, p in enumerate(parts):
        os.link(p, os.path.join(current, f"{i}.parquet"))
        run_to_end(ride_streams.start_ride_hourly_counts(spark, [legacy, current], out))
    got = _rows(ride_streams.stored_hourly_counts(spark, out))
    want = _rows(ride_streams.stream_ride_hourly_counts(spark, sf001))
    assert sorted(got) == sorted(want)


def test_counts_are_stored_by_the_tasks_that_hold_their_state(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    hours = spark.range(500).selectExpr("CAST(timestamp_seconds(id * 3600) AS TIMESTAMP_NTZ) AS pickup_datetime")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in RIDE_SCHEMA if f.name != "pickup_datetime"]
    hours.select("*", *missing).write.parquet(landing)
    run_to_end(ride_streams.start_ride_hourly_counts(spark, [landing], out))
    stored = ride_streams.stored_hourly_counts(spark, out)
    assert stored.count() == 500
    assert len(stored.inputFiles()) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_archive_stream_takes_each_archive_once(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    parts = _split_table(os.path.join(sf001, "bike_archives.parquet"), os.path.join(scratch, "all"), 3)
    os.makedirs(landing)
    out = os.path.join(scratch, "out")
    for p in parts:
        os.link(p, os.path.join(landing, os.path.basename(p)))
        run_to_end(bike_streams.start_bike_archive_ingest(spark, landing, out, fmt="parquet"))
    _forget_last_commit(os.path.join(out, "_checkpoint"))
    run_to_end(bike_streams.start_bike_archive_ingest(spark, landing, out, fmt="parquet"))
    from tripscope.plans import archives

    assert_same_rows(_rows(bike_streams.stored_stream_trips(spark, out)), _rows(archives.clean_bike_archives(spark, sf001)))
    unreadable = spark.read.parquet(os.path.join(out, "unreadable")).select("path").collect()
    assert len(unreadable) == len({r["path"] for r in unreadable})


def test_archive_stream_reads_zip_files_landing_in_a_folder(spark, scratch):
    import io
    import zipfile

    from tripscope.operators.cleaning import clean_bike_trips
    from tripscope.sources.archives import archive_lines, unpack_archives

    def archive(month: str, minutes: int) -> bytes:
        # Made-up current-layout export lines.
        header = "ride_id,rideable_type,started_at,ended_at,a,b,c,d,start_lat,start_lng,end_lat,end_lng,member_casual"
        rows = [
            f"R{i},classic,{month[:4]}-{month[4:]}-0{1 + i % 9} 08:00:00,{month[:4]}-{month[4:]}-0{1 + i % 9} 08:{minutes:02d}:00,a,b,c,d,40.7,-73.9,40.8,-74.0,member"
            for i in range(5)
        ]
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as z:
            z.writestr(f"{month}-tripdata.csv", "\n".join([header, *rows]) + "\n")
        return buf.getvalue()

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out = os.path.join(scratch, "out")
    for month, minutes in [("202103", 10), ("202104", 0), ("202105", 20)]:
        with open(os.path.join(landing, f"{month}-tripdata.csv.zip"), "wb") as f:
            f.write(archive(month, minutes))
        run_to_end(bike_streams.start_bike_archive_ingest(spark, landing, out, fmt="binaryFile"))
    got = _rows(bike_streams.stored_stream_trips(spark, out))
    rows = spark.read.format("binaryFile").load(landing).select("path", "content")
    want = _rows(clean_bike_trips(archive_lines(unpack_archives(rows))))
    assert len(got) == 10
    assert_same_rows(got, want)


def test_timer_triggered_stream_drains_and_stops(spark, sf001, scratch):
    out = os.path.join(scratch, "out")
    query = bike_streams.start_bike_monthly_counts(
        spark, os.path.join(sf001, "bike_lines.parquet"), out, available_now=False, processing_time="1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted(_rows(bike_streams.stored_monthly_counts(spark, out)))
    want = sorted(_rows(bike.volume_trend_monthly(spark, sf001).select("year", "month", "trips")))
    assert got == want


def test_counting_stream_keeps_two_batches_of_a_run(spark, sf001, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _split_table(os.path.join(sf001, "bike_lines.parquet"), landing, 5)
    run_to_end(bike_streams.start_bike_monthly_counts(spark, landing, out, max_files_per_trigger=1))
    assert sorted(os.listdir(os.path.join(out, "counts"))) == ["batch_id=3", "batch_id=4"]
    got = sorted(_rows(bike_streams.stored_monthly_counts(spark, out)))
    assert got == sorted(_rows(bike.volume_trend_monthly(spark, sf001).select("year", "month", "trips")))
