"""Bike-share jobs: cleaning, profiling and trend reports.

All jobs start from the raw export lines; cleaning is a projection and
filter fused into the scan, so a job that needs clean trips costs one
pass over the lines.  Report suites store an hourly summary once and roll
every report up from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.functions.calendar import duration_minutes, indexed_hour_band
from tripscope.operators import bursts, cleaning, profiles, rankings, recovery, running, stations, summaries, trends
from tripscope.operators.quantiles import quantiles_by
from tripscope.schemas import CLEAN_TRIP_COLUMNS, KEPT, OUTCOMES
from tripscope.sources.bike import read_bike_lines, read_clean_trips
from tripscope.sources.sinks import (
    read_counts_tsv,
    read_report_csv,
    run_together,
    write_clean_trips,
    write_counts_tsv,
    write_report_csv,
)
from tripscope.sources.workspace import new_run_dir, table_path


def bike_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored raw export lines."""
    return read_bike_lines(spark, table_path(data_dir, "bike_lines"))


def classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line with its cleaning outcome and parsed trip columns."""
    return cleaning.classify_bike_lines(bike_lines(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips of the stored lines, computed in the scan (not stored)."""
    return cleaning.kept_trips(classified_lines(spark, data_dir))


def trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report fact per clean trip."""
    return trends.bike_trip_facts(clean_trips(spark, data_dir))


def _run_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)


def _stored_report(spark: SparkSession, report: DataFrame, path: str, order_by: list) -> DataFrame:
    write_report_csv(report, path, order_by)
    return read_report_csv(spark, path, report.schema)


def _stored_counts(spark: SparkSession, counts: DataFrame, path: str, key: str) -> DataFrame:
    write_counts_tsv(counts, path, key)
    return read_counts_tsv(spark, path, counts.schema)


# --------------------------------------------------------------- cleaning

def clean_bike_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the export lines, quarantine the rejects and store the trips.

    The lines are checked once and staged as Parquet partitioned by outcome:
    ``classified/outcome=kept`` holds the trips and the other outcome
    folders are the quarantine (each rejected line with its reason).  The
    trips are then stored as headerless sorted CSV under ``trips``.
    Returns the kept trips; kept plus rejected rows equal the input rows.
    """
    out = _run_dir(spark, "clean_bike_trips", out_dir)
    classified = classified_lines(spark, data_dir)
    staged = classified.select(
        "source_file",
        "line_no",
        F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value"),
        "reject_reason",
        "outcome",
        *CLEAN_TRIP_COLUMNS,
    )
    staged.write.partitionBy("outcome").parquet(f"{out}/classified")
    # The declared schema also reads the folder that no lines at all leave.
    stored = spark.read.schema(staged.schema).parquet(f"{out}/classified")
    reconcile_outcomes(spark, bike_lines(spark, data_dir), stored, f"{out}/outcome_counts")
    kept = stored.filter(F.col("outcome") == KEPT).select(*CLEAN_TRIP_COLUMNS)
    write_clean_trips(kept, f"{out}/trips")
    return kept


class LineCountMismatch(RuntimeError):
    """Kept plus rejected lines do not add up to the input lines."""


def reconcile_outcomes(spark: SparkSession, lines: DataFrame, staged: DataFrame, path: str) -> None:
    """Store the line count of each outcome and check they add up to the input.

    Both counts are single aggregates (at most five rows come back), so the
    check costs one pass over the staged outcome column and a row count of
    the input.
    """
    counts = cleaning.outcome_counts(staged)
    counts.write.json(path)
    stored = {r["outcome"]: r["lines"] for r in spark.read.schema(counts.schema).json(path).collect()}
    total = lines.count()
    if sum(stored.values()) != total:
        raise LineCountMismatch(f"{sum(stored.values())} checked lines for {total} input lines: {stored}")


def bike_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected export line, unchanged, with the first rule it fails."""
    return cleaning.rejected_lines(classified_lines(spark, data_dir))


def bike_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count of each of the five cleaning outcomes (0 when none)."""
    return cleaning.outcome_counts(classified_lines(spark, data_dir))


def bike_reject_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per export month and reason, with the change of their share from month to month."""
    reasons = [o for o in OUTCOMES if o != KEPT]
    months = (
        classified_lines(spark, data_dir)
        .groupBy(F.substring("source_file", 1, 6).alias("export_month"))
        .agg(F.count("*").alias("lines"), *[F.count_if(F.col("reject_reason") == r).alias(r) for r in reasons])
    )
    counts = months.select(
        "export_month", "lines", F.stack(F.lit(len(reasons)), *[x for r in reasons for x in (F.lit(r), F.col(r))]).alias("reject_reason", "rejected_lines")
    ).withColumn("reject_pct", F.col("rejected_lines") / F.col("lines") * 100)
    previous = F.lag("reject_pct").over(Window.partitionBy("reject_reason").orderBy("export_month"))
    change = F.try_divide(F.col("reject_pct") - previous, previous) * 100
    return counts.select("export_month", "reject_reason", "lines", "rejected_lines", "reject_pct", change.alias("change_pct"))


def bike_layout_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines by layout, other lines and header lines."""
    return cleaning.layout_census(bike_lines(spark, data_dir))


def bike_trip_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean trip's signed wall-clock duration in seconds."""
    trips = cleaning.add_duration_seconds(clean_trips(spark, data_dir))
    return trips.select("start_time", "end_time", "duration_sec")


def bike_late_trips_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: kept trips and those starting outside the file's month."""
    return cleaning.late_trips_by_file(classified_lines(spark, data_dir))


def bike_trip_file_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept trips per export file month by how many months late they arrived."""
    return cleaning.trip_file_lag(classified_lines(spark, data_dir))


def clean_trip_file_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store clean trips as headerless sorted CSV and read them back typed."""
    out = _run_dir(spark, "clean_trip_file_roundtrip", out_dir)
    write_clean_trips(clean_trips(spark, data_dir), f"{out}/trips")
    return read_clean_trips(spark, f"{out}/trips")


def recover_bike_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Win back trips that cleaning rejected for quoted commas, empty last fields or fractions of a second.

    The rejected lines are read again once and staged under ``lines``:
    ``recovered=true`` holds the trips won back with the line they come from,
    ``recovered=false`` is the quarantine of lines that stay rejected, with
    their reason.  The trips are also stored in the form of clean trips under
    ``trips``.
    """
    out = _run_dir(spark, "recover_bike_rejects", out_dir)
    read = recovery.recover_trips(bike_line_rejects(spark, data_dir))
    read.write.partitionBy("recovered").parquet(f"{out}/lines")
    found = spark.read.schema(read.schema).parquet(f"{out}/lines").filter("recovered")
    write_clean_trips(found.select(*CLEAN_TRIP_COLUMNS), f"{out}/trips")
    return found.select("source_file", "line_no", "reject_reason", *CLEAN_TRIP_COLUMNS)


# --------------------------------------------------------------- places

def bike_area_balance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and day: bikes leaving and arriving, and how many must stand ready at midnight."""
    return running.area_balance_daily(clean_trips(spark, data_dir))


def bike_demand_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of trip starts in one area, each at most five minutes after the one before."""
    return bursts.demand_bursts(clean_trips(spark, data_dir))


def bike_start_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start points within 100 metres of each other, grouped into stations."""
    return stations.start_stations(spark, clean_trips(spark, data_dir))


# --------------------------------------------------------------- profiles

def _count_profile(spark: SparkSession, data_dir: str, key: str, out_dir: str | None) -> DataFrame:
    out = _run_dir(spark, f"bike_count_by_{key}", out_dir)
    counts = profiles.bike_count_by_key(clean_trips(spark, data_dir), key)
    return _stored_counts(spark, counts, f"{out}/{key}", key)


def bike_count_total(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total clean trips under the total label, stored as a key and count file."""
    out = _run_dir(spark, "bike_count_total", out_dir)
    total = profiles.bike_count_total(clean_trips(spark, data_dir))
    return _stored_counts(spark, total, f"{out}/total", "label")


def bike_count_by_year(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean trips per start year key (yyyy), stored as a key and count file."""
    return _count_profile(spark, data_dir, "year_key", out_dir)


def bike_count_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean trips per calendar month key (MM), years pooled, stored."""
    return _count_profile(spark, data_dir, "month_key", out_dir)


def bike_count_by_year_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean trips per yyyy-MM key, stored as a key and count file."""
    return _count_profile(spark, data_dir, "year_month_key", out_dir)


def bike_count_by_hour(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean trips per start hour key (HH), days pooled, stored."""
    return _count_profile(spark, data_dir, "hour_key", out_dir)


def stored_bike_summary(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Build the bike hourly summary once, store it under ``out`` and read it back."""
    summaries.bike_hourly_summary(clean_trips(spark, data_dir)).write.parquet(f"{out}/hourly_summary")
    return spark.read.parquet(f"{out}/hourly_summary")


def bike_hourly_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trips, duration sum and maximum per start (date, hour), stored for reports."""
    out = _run_dir(spark, "bike_hourly_summary", out_dir)
    return stored_bike_summary(spark, data_dir, out)


def bike_count_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The profiling job: total, year, month, year-month and hour counts in one pass.

    The lines are read once into the stored hourly summary; the five
    profiles roll up from it and are written as five key and count files.
    """
    out = _run_dir(spark, "bike_count_profiles", out_dir)
    summary = stored_bike_summary(spark, data_dir, out)
    table = profiles.bike_count_profiles_from_summary(summary)

    def write(profile: str):
        part = table.filter(F.col("profile") == profile).select("key", "trips")
        return lambda: write_counts_tsv(part, f"{out}/{profile}", "key")

    run_together([write(p) for p in ("total", "year", "month", "year_month", "hour")])
    return table


def bike_count_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips per day of week (1 = Sunday) and start hour."""
    return profiles.weekday_hour_counts(clean_trips(spark, data_dir), "start_time")


def bike_top_start_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 busiest exact start locations."""
    return rankings.top_start_points(clean_trips(spark, data_dir), 20)


def bike_duration_quantiles_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile trip minutes per numbered band."""
    trips = clean_trips(spark, data_dir)
    start = F.col("start_time")
    staged = trips.select(
        indexed_hour_band(F.hour(start)).alias("hour_band"),
        duration_minutes(start, F.col("end_time")).alias("duration_min"),
    )
    return quantiles_by(
        staged, ["hour_band"], "duration_min", {"p50_duration_min": 0.5, "p95_duration_min": 0.95}
    )


# --------------------------------------------------------------- trends

def volume_trend_yearly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Yearly volume with floored monthly and daily averages and their change, stored as CSV."""
    out = _run_dir(spark, "volume_trend_yearly", out_dir)
    report = trends.volume_trend_yearly(trip_facts(spark, data_dir))
    return _stored_report(spark, report, f"{out}/report", ["year"])


def volume_trend_monthly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly volume with its floored daily average and change, stored as CSV."""
    out = _run_dir(spark, "volume_trend_monthly", out_dir)
    report = trends.volume_trend_monthly(trip_facts(spark, data_dir))
    return _stored_report(spark, report, f"{out}/report", ["year", "month"])


def volume_trend_hour_band(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Volume per numbered band with hourly average and change, stored as CSV."""
    out = _run_dir(spark, "volume_trend_hour_band", out_dir)
    report = trends.volume_trend_hour_band(trip_facts(spark, data_dir))
    return _stored_report(spark, report, f"{out}/report", ["hour_band"])


def _duration(spark, data_dir, period, order, out_dir):
    out = _run_dir(spark, f"duration_trend_{period}", out_dir)
    report = trends.duration_trend(trip_facts(spark, data_dir), period)
    return _stored_report(spark, report, f"{out}/report", order)


def duration_trend_yearly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Yearly duration statistics with change of the mean, stored as CSV."""
    return _duration(spark, data_dir, "yearly", ["year"], out_dir)


def duration_trend_monthly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly duration statistics with change of the mean, stored as CSV."""
    return _duration(spark, data_dir, "monthly", ["year", "month"], out_dir)


def duration_trend_hour_band(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Duration statistics per numbered band with change of the mean, stored as CSV."""
    return _duration(spark, data_dir, "hour_band", ["hour_band"], out_dir)


def yearly_trip_rates_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly volume averaged over the months and days each year spans in the data."""
    return trends.yearly_trip_rates_calendar(trip_facts(spark, data_dir))


def bike_volume_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The volume analysis job: three reports from one read of the clean trips.

    The trips are read once into the stored hourly summary; the yearly,
    monthly and band reports roll up from it and are each written as one
    CSV file.
    """
    out = _run_dir(spark, "bike_volume_reports", out_dir)
    facts = trends.bike_summary_facts(stored_bike_summary(spark, data_dir, out))
    reports = trends.volume_reports(facts)
    run_together([_report_writer(report, f"{out}/{name}", name) for name, report in reports.items()])
    return trends.stack_reports(reports, trends.VOLUME_REPORT_COLUMNS)


def bike_duration_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The duration analysis job: three reports from one read of the clean trips."""
    out = _run_dir(spark, "bike_duration_reports", out_dir)
    facts = trends.bike_summary_facts(stored_bike_summary(spark, data_dir, out))
    reports = trends.duration_reports(facts)
    run_together([_report_writer(report, f"{out}/{name}", name) for name, report in reports.items()])
    return trends.stack_reports(reports, trends.DURATION_REPORT_COLUMNS)


def _report_writer(report: DataFrame, path: str, name: str):
    return lambda: write_report_csv(report, path, trends.REPORT_ORDER[name])



# --------------------------------------------------------------- reference SQL
#
# DuckDB statements over the stored tables (registered as views named
# bike_lines, ride_trips, ride_trips_legacy) that state what the jobs
# above return.  The tests run each job and its statement on the same
# tables and compare the rows.

_TIME_OK = (
    "regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
    " AND substr({t}, 12, 2) < '24'"
)
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _time_sql(text: str) -> str:
    return f"CASE WHEN {_TIME_OK.format(t=text)} THEN TRY_CAST({text} AS TIMESTAMP) END"


def _coordinate_sql(text: str) -> str:
    trimmed = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{_NUMBER}') THEN TRY_CAST({trimmed} AS DOUBLE) END"


# Every export line with its first failing rule (NULL when kept) and the
# six trip columns as the checks read them.
CLASSIFIED_BIKE_LINES_SQL = f"""
WITH split AS (
  SELECT source_file, line_no, value,
         string_split(regexp_replace(value, ',+$', ''), ',') AS f
  FROM bike_lines
), texts AS (
  SELECT *, len(f) AS n,
    CASE WHEN len(f) = 13 THEN f[3] ELSE substr(f[2], 2, 19) END AS st,
    CASE WHEN len(f) = 13 THEN left(f[4], length(f[3])) ELSE substr(f[3], 2, 19) END AS et,
    CASE WHEN len(f) = 13 THEN f[9] ELSE f[6] END AS c1,
    CASE WHEN len(f) = 13 THEN f[10] ELSE f[7] END AS c2,
    CASE WHEN len(f) = 13 THEN f[11] ELSE f[10] END AS c3,
    CASE WHEN len(f) = 13 THEN f[12] ELSE f[11] END AS c4
  FROM split
), parsed AS (
  SELECT *, {_time_sql("st")} AS start_time, {_time_sql("et")} AS end_time FROM texts
)
SELECT source_file, line_no, value,
  CASE WHEN n NOT IN (13, 15) THEN 'field_count'
       WHEN (n = 13 AND contains(f[1], 'ride')) OR (n = 15 AND contains(f[1], 'duration')) THEN 'header'
       WHEN start_time IS NULL OR end_time IS NULL THEN 'bad_timestamp'
       WHEN end_time <= start_time THEN 'non_positive_duration'
  END AS reject_reason,
  start_time, end_time,
  {_coordinate_sql("c1")} AS start_lat, {_coordinate_sql("c2")} AS start_lng,
  {_coordinate_sql("c3")} AS end_lat, {_coordinate_sql("c4")} AS end_lng
FROM parsed
"""

# Prefix giving later statements the views ``classified``, ``clean`` (the
# kept trips) and ``trip`` (clean trips with calendar parts and minutes).
CLEAN_TRIPS_CTE_SQL = f"""
WITH classified AS ({CLASSIFIED_BIKE_LINES_SQL}),
clean AS (
  SELECT start_time, end_time, start_lat, start_lng, end_lat, end_lng
  FROM classified WHERE reject_reason IS NULL
),
trip AS (
  SELECT *, CAST(year(start_time) AS INT) AS year, CAST(month(start_time) AS INT) AS month,
         CAST(day(start_time) AS INT) AS day, CAST(hour(start_time) AS INT) AS hour,
         CAST(floor(date_diff('second', start_time, end_time) / 60) AS BIGINT) AS duration_min,
         strftime(start_time, '%Y-%m-%d %H:%M:%S') AS ts_text,
         CASE WHEN hour(start_time) < 3 THEN '1. 0-3' WHEN hour(start_time) < 6 THEN '2. 3-6'
              WHEN hour(start_time) < 9 THEN '3. 6-9' WHEN hour(start_time) < 12 THEN '4. 9-12'
              WHEN hour(start_time) < 15 THEN '5. 12-15' WHEN hour(start_time) < 18 THEN '6. 15-18'
              WHEN hour(start_time) < 21 THEN '7. 18-21' ELSE '8. 21-24' END AS hour_band
  FROM clean
)
"""

CLEAN_BIKE_TRIPS_SQL = CLEAN_TRIPS_CTE_SQL + "SELECT * FROM clean"

BIKE_LINE_REJECTS_SQL = (
    CLEAN_TRIPS_CTE_SQL
    + "SELECT source_file, line_no, value, reject_reason FROM classified WHERE reject_reason IS NOT NULL"
)

BIKE_AREA_BALANCE_DAILY_SQL = (
    CLEAN_TRIPS_CTE_SQL
    + """
, stops AS (
  SELECT start_lat AS lat, start_lng AS lng, start_time AS moment, 1 AS n FROM clean
  UNION ALL SELECT end_lat, end_lng, end_time, -1 FROM clean
),
moments AS (
  SELECT CAST(round(CAST(lat AS DECIMAL(18, 9)), 2) AS DOUBLE) AS area_lat, CAST(round(CAST(lng AS DECIMAL(18, 9)), 2) AS DOUBLE) AS area_lng,
    CAST(moment AS DATE) AS trip_date, moment, sum(n) AS net, count(*) FILTER (n = 1) AS departures, count(*) FILTER (n = -1) AS arrivals
  FROM stops WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY ALL
),
running AS (SELECT *, sum(net) OVER (PARTITION BY area_lat, area_lng, trip_date ORDER BY moment) AS excess FROM moments)
SELECT area_lat, area_lng, trip_date, CAST(sum(departures) AS BIGINT) AS departures, CAST(sum(arrivals) AS BIGINT) AS arrivals,
  CAST(-sum(net) AS BIGINT) AS net_bikes, CAST(greatest(max(excess), 0) AS BIGINT) AS bikes_needed
FROM running GROUP BY ALL
"""
)

BIKE_DEMAND_BURSTS_SQL = (
    CLEAN_TRIPS_CTE_SQL
    + """
, starts AS (
  SELECT CAST(round(CAST(start_lat AS DECIMAL(18, 9)), 2) AS DOUBLE) AS area_lat,
    CAST(round(CAST(start_lng AS DECIMAL(18, 9)), 2) AS DOUBLE) AS area_lng, start_time
  FROM clean WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL
),
gaps AS (
  SELECT *, CAST(coalesce(start_time > lag(start_time) OVER area + INTERVAL 5 MINUTE, true) AS INT) AS begins
  FROM starts WINDOW area AS (PARTITION BY area_lat, area_lng ORDER BY start_time)
),
runs AS (SELECT *, sum(begins) OVER (PARTITION BY area_lat, area_lng ORDER BY start_time) AS run FROM gaps)
SELECT area_lat, area_lng, min(start_time) AS burst_start, max(start_time) AS burst_end, count(*) AS trips
FROM runs GROUP BY area_lat, area_lng, run
"""
)

BIKE_REJECT_TREND_MONTHLY_SQL = (
    CLEAN_TRIPS_CTE_SQL
    + """
, months AS (SELECT substr(source_file, 1, 6) AS export_month, CAST(count(*) AS BIGINT) AS lines FROM classified GROUP BY 1),
shares AS (
  SELECT m.export_month, r.reject_reason, m.lines,
    (SELECT count(*) FROM classified c WHERE c.reject_reason = r.reject_reason AND substr(c.source_file, 1, 6) = m.export_month) AS rejected_lines
  FROM months m CROSS JOIN (VALUES ('field_count'), ('header'), ('bad_timestamp'), ('non_positive_duration')) AS r(reject_reason)
),
changes AS (SELECT *, rejected_lines / lines * 100 AS reject_pct, lag(rejected_lines / lines * 100) OVER (PARTITION BY reject_reason ORDER BY export_month) AS previous FROM shares)
SELECT export_month, reject_reason, lines, rejected_lines, reject_pct, (reject_pct - previous) / nullif(previous, 0) * 100 AS change_pct FROM changes
"""
)

BIKE_REJECT_SUMMARY_SQL = (
    CLEAN_TRIPS_CTE_SQL
    + """
SELECT o.outcome, CAST(count(c.outcome) AS BIGINT) AS lines
FROM (VALUES ('kept'), ('field_count'), ('header'), ('bad_timestamp'), ('non_positive_duration')) AS o(outcome)
LEFT JOIN (SELECT coalesce(reject_reason, 'kept') AS outcome FROM classified) AS c USING (outcome)
GROUP BY o.outcome
"""
)

BIKE_LAYOUT_CENSUS_SQL = """
WITH split AS (
  SELECT source_file, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM bike_lines
)
SELECT source_file, CAST(count(*) AS BIGINT) AS lines,
  CAST(sum(CASE WHEN len(f) = 13 THEN 1 ELSE 0 END) AS BIGINT) AS current_lines,
  CAST(sum(CASE WHEN len(f) = 15 THEN 1 ELSE 0 END) AS BIGINT) AS legacy_lines,
  CAST(sum(CASE WHEN len(f) NOT IN (13, 15) THEN 1 ELSE 0 END) AS BIGINT) AS other_lines,
  CAST(sum(CASE WHEN (len(f) = 13 AND contains(f[1], 'ride'))
                  OR (len(f) = 15 AND contains(f[1], 'duration')) THEN 1 ELSE 0 END) AS BIGINT) AS header_lines
FROM split GROUP BY source_file
"""

BIKE_TRIP_SECONDS_SQL = (
    CLEAN_TRIPS_CTE_SQL
    + "SELECT start_time, end_time, CAST(date_diff('second', start_time, end_time) AS BIGINT) AS duration_sec FROM clean"
)

BIKE_LATE_TRIPS_BY_FILE_SQL = (
    CLEAN_TRIPS_CTE_SQL
    + """
SELECT source_file, CAST(count(*) AS BIGINT) AS trips,
  CAST(sum(CASE WHEN strftime(start_time, '%Y%m') <> substr(source_file, 1, 6) THEN 1 ELSE 0 END) AS BIGINT)
    AS other_month_trips
FROM classified WHERE reject_reason IS NULL GROUP BY source_file
"""
)

BIKE_COUNT_TOTAL_SQL = (
    CLEAN_TRIPS_CTE_SQL + "SELECT 'Total number of records: ' AS label, CAST(count(*) AS BIGINT) AS trips FROM clean"
)


def _key_count_sql(name: str, start: int, length: int) -> str:
    return (
        CLEAN_TRIPS_CTE_SQL
        + f"SELECT substr(ts_text, {start}, {length}) AS {name}, CAST(count(*) AS BIGINT) AS trips "
        + "FROM trip GROUP BY 1"
    )


BIKE_COUNT_BY_YEAR_SQL = _key_count_sql("year_key", 1, 4)
BIKE_COUNT_BY_MONTH_SQL = _key_count_sql("month_key", 6, 2)
BIKE_COUNT_BY_YEAR_MONTH_SQL = _key_count_sql("year_month_key", 1, 7)
BIKE_COUNT_BY_HOUR_SQL = _key_count_sql("hour_key", 12, 2)

BIKE_COUNT_PROFILES_SQL = (
    CLEAN_TRIPS_CTE_SQL
    + """
SELECT 'total' AS profile, 'Total number of records: ' AS key, CAST(count(*) AS BIGINT) AS trips FROM trip
UNION ALL SELECT 'year', substr(ts_text, 1, 4), count(*) FROM trip GROUP BY 2
UNION ALL SELECT 'month', substr(ts_text, 6, 2), count(*) FROM trip GROUP BY 2
UNION ALL SELECT 'year_month', substr(ts_text, 1, 7), count(*) FROM trip GROUP BY 2
UNION ALL SELECT 'hour', substr(ts_text, 12, 2), count(*) FROM trip GROUP BY 2
"""
)

BIKE_HOURLY_SUMMARY_SQL = (
    CLEAN_TRIPS_CTE_SQL
    + """
SELECT CAST(start_time AS DATE) AS trip_date, hour, CAST(count(*) AS BIGINT) AS trips,
  CAST(sum(duration_min) AS BIGINT) AS duration_min_sum, max(duration_min) AS duration_min_max
FROM trip GROUP BY 1, 2
"""
)

BIKE_TOP_START_POINTS_SQL = (
    CLEAN_TRIPS_CTE_SQL
    + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, start_lat, start_lng) AS INT) AS rank,
         start_lat, start_lng, CAST(count(*) AS BIGINT) AS trips
  FROM clean WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL
  GROUP BY start_lat, start_lng
) WHERE rank <= 20
"""
)

BIKE_COUNT_BY_WEEKDAY_HOUR_SQL = (
    CLEAN_TRIPS_CTE_SQL
    + "SELECT CAST(dayofweek(start_time) + 1 AS INT) AS weekday, hour, CAST(count(*) AS BIGINT) AS trips "
    + "FROM trip GROUP BY 1, 2"
)

_CHANGE = "coalesce({v} - lag({v}) OVER (ORDER BY {o}), 0) / nullif(lag({v}) OVER (ORDER BY {o}), 0) * 100"

_YEARLY_VOLUME = """
SELECT year, trips, avg_monthly_trips, avg_daily_trips,
  {monthly} AS monthly_change_pct, {daily} AS daily_change_pct
FROM (
  SELECT year, CAST(count(*) AS BIGINT) AS trips,
    CAST(floor(count(*) / CASE year WHEN 2019 THEN 11 WHEN 2020 THEN 12 WHEN 2021 THEN 12 WHEN 2022 THEN 5 END)
         AS BIGINT) AS avg_monthly_trips,
    CAST(floor(count(*) / CASE year WHEN 2019 THEN 333 WHEN 2020 THEN 365 WHEN 2021 THEN 365 WHEN 2022 THEN 150 END)
         AS BIGINT) AS avg_daily_trips
  FROM trip GROUP BY year
) AS y
""".format(
    monthly=_CHANGE.format(v="avg_monthly_trips", o="year"), daily=_CHANGE.format(v="avg_daily_trips", o="year")
)
VOLUME_TREND_YEARLY_SQL = CLEAN_TRIPS_CTE_SQL + _YEARLY_VOLUME

_MONTHLY_VOLUME = """
SELECT year, month, trips, avg_daily_trips, {change} AS change_pct
FROM (
  SELECT year, month, CAST(count(*) AS BIGINT) AS trips,
         CAST(floor(count(*) / max(day)) AS BIGINT) AS avg_daily_trips
  FROM trip GROUP BY year, month
) AS m
""".format(change=_CHANGE.format(v="avg_daily_trips", o="year, month"))
VOLUME_TREND_MONTHLY_SQL = CLEAN_TRIPS_CTE_SQL + _MONTHLY_VOLUME

_BAND_VOLUME = """
SELECT hour_band, trips, avg_hourly_trips, {change} AS change_pct
FROM (
  SELECT hour_band, CAST(count(*) AS BIGINT) AS trips, CAST(floor(count(*) / 3) AS BIGINT) AS avg_hourly_trips
  FROM trip GROUP BY hour_band
) AS b
""".format(change=_CHANGE.format(v="avg_hourly_trips", o="hour_band"))
VOLUME_TREND_HOUR_BAND_SQL = CLEAN_TRIPS_CTE_SQL + _BAND_VOLUME


def _duration_sql(keys: str, order: str) -> str:
    return """
SELECT {keys}, trips, avg_duration_min, max_duration_min, {change} AS change_pct
FROM (
  SELECT {keys}, CAST(count(*) AS BIGINT) AS trips, avg(duration_min) AS avg_duration_min,
         max(duration_min) AS max_duration_min
  FROM trip GROUP BY {keys}
) AS d
""".format(keys=keys, change=_CHANGE.format(v="avg_duration_min", o=order))


DURATION_TREND_YEARLY_SQL = CLEAN_TRIPS_CTE_SQL + _duration_sql("year", "year")
DURATION_TREND_MONTHLY_SQL = CLEAN_TRIPS_CTE_SQL + _duration_sql("year, month", "year, month")
DURATION_TREND_HOUR_BAND_SQL = CLEAN_TRIPS_CTE_SQL + _duration_sql("hour_band", "hour_band")

YEARLY_TRIP_RATES_CALENDAR_SQL = (
    CLEAN_TRIPS_CTE_SQL
    + """
, span AS (
  SELECT CAST(date_trunc('month', min(start_time)) AS DATE) AS first_day,
         CAST(last_day(max(start_time)) AS DATE) AS last_day FROM trip
), yearly AS (
  SELECT year, CAST(count(*) AS BIGINT) AS trips FROM trip GROUP BY year
), bounded AS (
  SELECT year, trips,
    greatest(make_date(year, 1, 1), first_day) AS d0, least(make_date(year, 12, 31), last_day) AS d1
  FROM yearly, span
)
SELECT year, trips,
  CAST((year(d1) * 12 + month(d1)) - (year(d0) * 12 + month(d0)) + 1 AS INT) AS months,
  CAST(date_diff('day', d0, d1) + 1 AS INT) AS days,
  CAST(floor(trips / ((year(d1) * 12 + month(d1)) - (year(d0) * 12 + month(d0)) + 1)) AS BIGINT)
    AS avg_monthly_trips,
  CAST(floor(trips / (date_diff('day', d0, d1) + 1)) AS BIGINT) AS avg_daily_trips
FROM bounded
"""
)

BIKE_VOLUME_REPORTS_SQL = (
    CLEAN_TRIPS_CTE_SQL
    + f"""
, yearly AS ({_YEARLY_VOLUME}), monthly AS ({_MONTHLY_VOLUME}), banded AS ({_BAND_VOLUME})
SELECT 'yearly' AS report, year, CAST(NULL AS INT) AS month, CAST(NULL AS VARCHAR) AS hour_band, trips,
  avg_monthly_trips, avg_daily_trips, CAST(NULL AS BIGINT) AS avg_hourly_trips,
  monthly_change_pct, daily_change_pct, CAST(NULL AS DOUBLE) AS hourly_change_pct FROM yearly
UNION ALL
SELECT 'monthly', year, month, NULL, trips, NULL, avg_daily_trips, NULL, NULL, change_pct, NULL FROM monthly
UNION ALL
SELECT 'hour_band', NULL, NULL, hour_band, trips, NULL, NULL, avg_hourly_trips, NULL, NULL, change_pct FROM banded
"""
)

BIKE_DURATION_REPORTS_SQL = (
    CLEAN_TRIPS_CTE_SQL
    + f"""
, yearly AS ({_duration_sql("year", "year")}),
monthly AS ({_duration_sql("year, month", "year, month")}),
banded AS ({_duration_sql("hour_band", "hour_band")})
SELECT 'yearly' AS report, year, CAST(NULL AS INT) AS month, CAST(NULL AS VARCHAR) AS hour_band, trips,
  avg_duration_min, max_duration_min, change_pct FROM yearly
UNION ALL SELECT 'monthly', year, month, NULL, trips, avg_duration_min, max_duration_min, change_pct FROM monthly
UNION ALL SELECT 'hour_band', NULL, NULL, hour_band, trips, avg_duration_min, max_duration_min, change_pct FROM banded
"""
)

CLEAN_TRIP_FILE_ROUNDTRIP_SQL = CLEAN_BIKE_TRIPS_SQL

BIKE_TRIP_FILE_LAG_SQL = (
    CLEAN_TRIPS_CTE_SQL
    + """
SELECT substr(source_file, 1, 6) AS file_month,
  TRY_CAST(substr(source_file, 1, 4) AS INT) * 12 + TRY_CAST(substr(source_file, 5, 2) AS INT)
    - (CAST(year(start_time) AS INT) * 12 + CAST(month(start_time) AS INT)) AS lag_months,
  CAST(count(*) AS BIGINT) AS trips
FROM classified WHERE reject_reason IS NULL GROUP BY 1, 2
"""
)

BIKE_MONTHLY_COUNTS_SQL = (
    CLEAN_TRIPS_CTE_SQL + "SELECT year, month, CAST(count(*) AS BIGINT) AS trips FROM trip GROUP BY year, month"
)
