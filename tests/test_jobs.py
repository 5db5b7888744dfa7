"""The job catalogue and the command line."""

from __future__ import annotations

from tripscope.__main__ import main
from tripscope.jobs import catalogue


def test_catalogue_holds_the_main_jobs():
    jobs = catalogue()
    for name in ["clean_bike_trips", "enrich_ride_trips", "ride_profiling", "bike_volume_reports",
                 "stream_clean_bike_lines", "upsert_ride_month_partitions", "sort_trips"]:
        assert name in jobs
    assert "stored_bike_summary" not in jobs


def test_command_line_lists_and_runs(spark, sf0001, capsys):
    assert main(["list"]) == 0
    assert "volume_trend_monthly" in capsys.readouterr().out
    assert main(["run", "bike_reject_summary", sf0001, "--show", "5"]) == 0
    assert "non_positive_duration" in capsys.readouterr().out
