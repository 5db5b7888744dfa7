"""Single-step jobs: one operator applied to the whole stored tables.

Each job runs one stage of the bike or ride pipeline on its own, so a stage
can be inspected, timed or stored separately.  Sinks write into a fresh run
folder under the shared work folder and return what they stored, read
back; the writers' file layout is part of what they return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators import cleaning, columns, enrichment, profiles, trends
from tripscope.plans.bike import bike_lines, clean_trips, trip_facts
from tripscope.plans.rides import RIDE_TABLES, enriched_rides, ride_history
from tripscope.schemas import CLEAN_TRIP_COLUMNS, ENRICHED_RIDE_SCHEMA
from tripscope.sources import bike as bike_sources
from tripscope.sources import rides as ride_sources
from tripscope.sources import sinks
from tripscope.sources.workspace import new_run_dir, table_path

LINE_KEYS = ["source_file", "line_no"]


def _fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return columns.split_fields(bike_lines(spark, data_dir))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-header lines of both layouts as six text columns, tagged by layout (one scan)."""
    fields = columns.drop_header_lines(_fields(spark, data_dir))
    return columns.project_trip_fields(fields).drop("value")


# ------------------------------------------------------------------ sources

def read_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips stored as headerless CSV, read back by position with typed columns."""
    out = new_run_dir(spark, "read_clean_trips")
    sinks.write_clean_trips(clean_trips(spark, data_dir), f"{out}/trips")
    return bike_sources.read_clean_trips(spark, f"{out}/trips")


def read_ride_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current ride delivery read with the declared, validated schema."""
    return ride_sources.read_ride_trips(spark, table_path(data_dir, RIDE_TABLES["current"]))


# ------------------------------------------------------------------ sinks

def write_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored clean-trip CSV as text lines (one record per trip, in sort order)."""
    out = new_run_dir(spark, "write_clean_trips")
    sinks.write_clean_trips(clean_trips(spark, data_dir), f"{out}/trips")
    return spark.read.text(f"{out}/trips")


def write_counts_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored per-year count file as text lines (key, tab, count)."""
    out = new_run_dir(spark, "write_counts_tsv")
    sinks.write_counts_tsv(profiles.bike_count_by_year(clean_trips(spark, data_dir)), f"{out}/year", "year_key")
    return spark.read.text(f"{out}/year")


def write_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored monthly volume report as text lines, header first."""
    out = new_run_dir(spark, "write_report_csv")
    report = trends.volume_trend_monthly(trip_facts(spark, data_dir))
    sinks.write_report_csv(report, f"{out}/report", ["year", "month"])
    return spark.read.text(f"{out}/report")


def write_trips_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rides stored as Parquet, read back."""
    out = new_run_dir(spark, "write_trips_parquet")
    sinks.write_trips_parquet(enriched_rides(spark, data_dir), f"{out}/rides")
    return spark.read.schema(ENRICHED_RIDE_SCHEMA).parquet(f"{out}/rides")


def write_trips_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rides stored in year and month folders, read back with the folder columns."""
    out = new_run_dir(spark, "write_trips_partitioned")
    sinks.write_trips_partitioned(enriched_rides(spark, data_dir), f"{out}/rides", ("year", "month"))
    return spark.read.schema(ENRICHED_RIDE_SCHEMA).parquet(f"{out}/rides").select(*ENRICHED_RIDE_SCHEMA.fieldNames())


# ------------------------------------------------------------------ line steps

def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line with its comma-separated fields."""
    return _fields(spark, data_dir).select(*LINE_KEYS, "fields")


def detect_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line with its layout ('current', 'legacy' or NULL)."""
    return columns.detect_layout(_fields(spark, data_dir)).select(*LINE_KEYS, "layout")


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that are not headers of either layout."""
    return columns.drop_header_lines(_fields(spark, data_dir)).select(*LINE_KEYS, "value")


def project_current_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-layout lines as six text columns."""
    return columns.project_current_layout(_fields(spark, data_dir)).drop("value")


def project_legacy_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy lines as six text columns."""
    return columns.project_legacy_layout(_fields(spark, data_dir)).drop("value")


def union_trip_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-header lines of both layouts as one table of six text columns.

    The stored lines mix both layouts, so one projection by layout replaces
    a union of two scans; ``operators.columns.union_trip_layouts`` joins
    layouts that arrive as separate tables.
    """
    return _texts(spark, data_dir)


def trim_timestamp_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both layouts with their time text cut to yyyy-MM-dd HH:mm:ss."""
    return columns.trim_timestamp_text(_texts(spark, data_dir))


def parse_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both layouts with parsed times and coordinates (NULL where not valid)."""
    return columns.parse_coordinates(columns.parse_trip_times(columns.trim_timestamp_text(_texts(spark, data_dir))))


def add_duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed trips with their signed wall-clock seconds."""
    return cleaning.add_duration_seconds(parse_trip_times(spark, data_dir))


def filter_positive_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed trips lasting strictly more than 0 seconds."""
    return cleaning.filter_positive_duration(add_duration_seconds(spark, data_dir))


def filter_delimited_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines with at least two comma-separated fields."""
    return columns.filter_delimited_lines(bike_lines(spark, data_dir))


# ------------------------------------------------------------------ trip columns

def add_period_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with their yyyy, MM, yyyy-MM and HH start keys."""
    return profiles.add_period_keys(clean_trips(spark, data_dir))


def add_hour_band_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with the numbered three-hour band of their start."""
    trips = clean_trips(spark, data_dir).withColumn("hour", F.hour("start_time"))
    return columns.add_hour_band_indexed(trips)


def drop_unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride history without its administrative and consumed columns."""
    return enrichment.drop_unused_columns(ride_history(spark, data_dir).drop("source"))


def add_duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride history with floored wall-clock minutes from pickup to dropoff."""
    return columns.add_duration_minutes(ride_history(spark, data_dir), "pickup_datetime", "dropoff_datetime")


def add_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride history with date, year, month, day, weekday and hour of the pickup."""
    return columns.add_calendar_parts(ride_history(spark, data_dir), "pickup_datetime")


def add_hour_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rides with the plain three-hour band of the pickup hour."""
    return columns.add_hour_band(enriched_rides(spark, data_dir))


def add_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride history with the company name of each licence code."""
    return columns.add_company(ride_history(spark, data_dir))


def add_total_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride history with the total of its seven fee parts."""
    return columns.add_total_fee(ride_history(spark, data_dir))


# ------------------------------------------------------------------ report steps

def yearly_trip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bike trips per year with floored averages over the study's fixed divisors."""
    counts = trip_facts(spark, data_dir).groupBy("year").agg(F.sum("trips").cast("long").alias("trips"))
    return trends.yearly_trip_rates(counts)


def monthly_trip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bike trips per month with the floored daily average over the latest day seen."""
    return trends.monthly_trip_rates(trip_facts(spark, data_dir))


def hour_band_trip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bike trips per numbered band with the band total over three."""
    return trends.hour_band_trip_rates(trip_facts(spark, data_dir))


def duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bike trip count, mean and maximum floored minutes per year and month."""
    return trends.duration_stats(trip_facts(spark, data_dir), ["year", "month"])


def add_previous_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bike trip rates with the previous month's daily average."""
    return trends.add_previous_period(monthly_trip_rates(spark, data_dir), "avg_daily_trips", ["year", "month"])


def add_percent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bike trip rates with the month-over-month change of the daily average."""
    return trends.add_percent_change(monthly_trip_rates(spark, data_dir), "avg_daily_trips", ["year", "month"], "change_pct")


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly bike volume report in period order."""
    return trends.sort_report(add_percent_change(spark, data_dir), ["year", "month"])


def sort_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clean bike trips ordered by their six columns."""
    return sinks.sort_trips(clean_trips(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five clean bike trips in the order of their six columns."""
    return trends.preview_rows(clean_trips(spark, data_dir), 5, CLEAN_TRIP_COLUMNS)
