"""Ride-hail jobs: reading both delivery layouts, enrichment, profiles and reports.

Enrichment is one projection over the ride history, fused into the scan.
Jobs that produce several outputs (profiling) store an hourly summary of
the enriched rides once and roll every output up from it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.functions.calendar import duration_minutes, plain_hour_band
from tripscope.functions.rides import company_of, total_fee
from tripscope.operators import asof, enrichment, fees, profiles, quality, rankings, summaries, trends
from tripscope.operators.quantiles import approx_distinct_by, medians_by, quantiles_by
from tripscope.plans.storage import upsert_ride_deliveries
from tripscope.schemas import ENRICHED_RIDE_SCHEMA, FEE_COLUMNS, RIDE_COLUMNS
from tripscope.sources.rides import reconcile_ride_layouts as _reconcile
from tripscope.sources.sinks import read_report_csv, run_together, write_report_csv, write_trips_partitioned
from tripscope.sources.workspace import new_run_dir, table_path

# Ride tables of a data folder and the source label each carries.
RIDE_TABLES = {"legacy": "ride_trips_legacy", "current": "ride_trips"}


def ride_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both delivery layouts as one table in the shared schema, tagged by ``source``."""
    return _reconcile(spark, {src: table_path(data_dir, t) for src, t in RIDE_TABLES.items()})


def enriched_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ride-history row enriched (not stored)."""
    return enrichment.enrich_ride_trips(ride_history(spark, data_dir))


def ride_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report fact per enriched ride with a pickup time."""
    return trends.ride_trip_facts(enriched_rides(spark, data_dir))


def _run_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)


def _stored_report(spark: SparkSession, report: DataFrame, path: str, order_by: list) -> DataFrame:
    write_report_csv(report, path, order_by)
    return read_report_csv(spark, path, report.schema)


# --------------------------------------------------------------- reading, ETL

def reconcile_ride_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both ride layouts read with one declared, validated schema."""
    return ride_history(spark, data_dir).select(*RIDE_COLUMNS)


def read_enriched_store(spark: SparkSession, path: str) -> DataFrame:
    """An enriched ride store (Parquet partitioned by year and month), typed."""
    return spark.read.schema(ENRICHED_RIDE_SCHEMA).parquet(path).select(*ENRICHED_RIDE_SCHEMA.fieldNames())


def enrich_ride_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ride ETL job: enrich every ride and store it partitioned by year and month.

    Rows are rebalanced by month before the write, so a month holding a
    large share of the rides is spread over several tasks and files.
    Returns the stored table read back.
    """
    out = _run_dir(spark, "enrich_ride_trips", out_dir)
    write_trips_partitioned(enriched_rides(spark, data_dir), f"{out}/rides", ("year", "month"))
    return read_enriched_store(spark, f"{out}/rides")


def ride_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts and schema of the enriched rides with their hour band."""
    return enrichment.table_shape(enrichment.add_hour_band(enriched_rides(spark, data_dir)))


def preview_enriched_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three enriched rides in a repeatable order."""
    order = [
        "pickup_datetime",
        "duration_min",
        "total_fee",
        "trip_miles",
        "company",
        "shared_request_flag",
        "shared_match_flag",
    ]
    return trends.preview_rows(enriched_rides(spark, data_dir), 3, order)


def ride_elapsed_minutes_zoned(spark: SparkSession, data_dir: str) -> DataFrame:
    """True elapsed minutes of every ride when its times are New York local times."""
    return enrichment.elapsed_minutes_zoned(ride_history(spark, data_dir), "America/New_York")


def dedupe_ride_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct ride record once (all columns compared, NULL equal to NULL)."""
    return quality.dedupe_rows(reconcile_ride_layouts(spark, data_dir))


def ride_fee_outliers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides with a negative fee or one above the 99th percentile of their pickup month and company."""
    pickup = F.col("pickup_datetime")
    keys = ["year", "month", "company"]
    rides = ride_history(spark, data_dir).withColumns(
        {
            "year": F.year(pickup),
            "month": F.month(pickup),
            "company": company_of(F.col("hvfhs_license_num")),
            "total_fee": total_fee(),
        }
    )
    limits = rides.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY total_fee)").alias("fee_limit")
    )
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    fault = F.when(F.col("total_fee") < 0, "negative").when(F.col("total_fee") > F.col("fee_limit"), "high")
    places = ["pickup_datetime", "dropoff_datetime", "pulocationid", "dolocationid", "trip_miles"]
    return (
        rides.join(limits, same)
        .withColumn("fault", fault)
        .filter(F.col("fault").isNotNull())
        .select(*keys, "fault", "total_fee", "fee_limit", "hvfhs_license_num", *places, *FEE_COLUMNS)
    )


def ride_route_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical wait, travel time and fee between any two zones in each three-hour band of the day."""
    pickup = F.col("pickup_datetime")
    rides = (
        ride_history(spark, data_dir)
        .filter(pickup.isNotNull())
        .select(
            "pulocationid",
            "dolocationid",
            plain_hour_band(F.hour(pickup)).alias("hour_band"),
            duration_minutes(F.col("request_datetime"), pickup).alias("median_wait_min"),
            duration_minutes(pickup, F.col("dropoff_datetime")).alias("median_ride_min"),
            total_fee().alias("median_fee"),
        )
    )
    keys = ["pulocationid", "dolocationid", "hour_band"]
    return medians_by(rides, keys, ["median_wait_min", "median_ride_min", "median_fee"]).select(
        *keys,
        F.col("trips").alias("rides"),
        F.col("median_wait_min").cast("long"),
        F.col("median_ride_min").cast("long"),
        "median_fee",
    )


def ride_zone_car_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ride, how long before its pickup a car last became free in the same zone."""
    return asof.zone_car_gaps(ride_history(spark, data_dir))


def estimate_ride_fees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, model_path: str | None = None, learn_before: str = "2022-01-01"
) -> DataFrame:
    """Estimate the fee of every ride from ``learn_before`` on from what earlier rides cost.

    The typical fees learned are stored under ``model``; a later run that is
    given their path as ``model_path`` uses them and learns nothing.  The mean
    absolute error over the estimated rides, and that of always estimating
    the typical fee of all earlier rides, are stored under ``errors``.
    """
    out = _run_dir(spark, "estimate_ride_fees", out_dir)
    rides = ride_history(spark, data_dir).select(
        "pickup_datetime",
        "pulocationid",
        "dolocationid",
        "trip_miles",
        company_of(F.col("hvfhs_license_num")).alias("company"),
        total_fee().alias("total_fee"),
    )
    since = F.lit(learn_before).cast("timestamp_ntz")
    if model_path is None:
        model_path = f"{out}/model"
        fees.learn_fees(rides.filter(F.col("pickup_datetime") < since)).write.partitionBy("level").parquet(model_path)
    model = spark.read.schema(fees.MODEL_SCHEMA).parquet(model_path)
    fees.estimate_fees(rides.filter(F.col("pickup_datetime") >= since), model).write.parquet(f"{out}/estimates")
    estimated = spark.read.parquet(f"{out}/estimates")
    fees.fee_errors(estimated, model).write.json(f"{out}/errors")
    return estimated


def ride_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fault counts per source layout and pickup month."""
    return quality.ride_data_quality(ride_history(spark, data_dir))


# --------------------------------------------------------------- profiles

def _profile(spark, data_dir, profile, out_dir):
    out = _run_dir(spark, f"ride_count_by_{profile}", out_dir)
    counts = profiles.ride_count_profile(enriched_rides(spark, data_dir), profile)
    keys = profiles.RIDE_PROFILES[profile][0]
    return _stored_report(spark, counts, f"{out}/{profile}", keys)


def ride_count_by_year_company(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rides with a pickup hour per year and company, stored as CSV."""
    return _profile(spark, data_dir, "year_company", out_dir)


def ride_count_by_year(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rides with a pickup hour per year, stored as CSV."""
    return _profile(spark, data_dir, "year", out_dir)


def ride_count_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rides with a pickup hour per calendar month, years pooled, stored as CSV."""
    return _profile(spark, data_dir, "month", out_dir)


def ride_count_by_hour(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All rides per pickup hour (NULL hour included), stored as CSV."""
    return _profile(spark, data_dir, "hour", out_dir)


def ride_count_by_hour_band(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All rides per plain three-hour band (NULL hour in '21-24'), stored as CSV."""
    return _profile(spark, data_dir, "hour_band", out_dir)


def ride_count_by_year_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All rides per pickup year and month, stored as CSV."""
    return _profile(spark, data_dir, "year_month", out_dir)


def ride_count_shared_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All rides per pickup month and shared-request flag value, stored as CSV."""
    return _profile(spark, data_dir, "shared_by_month", out_dir)


def ride_count_by_weekday(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rides with a pickup hour per day of week (1 = Sunday), stored as CSV."""
    return _profile(spark, data_dir, "weekday", out_dir)


def ride_count_by_year_weekday(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rides with a pickup hour per year and day of week, stored as CSV."""
    return _profile(spark, data_dir, "year_weekday", out_dir)


def stored_ride_summary(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Build the ride hourly summary once, store it under ``out`` and read it back."""
    summaries.ride_hourly_summary(enriched_rides(spark, data_dir)).write.parquet(f"{out}/hourly_summary")
    return spark.read.parquet(f"{out}/hourly_summary")


def ride_hourly_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows, duration and fee totals per (date, hour, company, shared flag), stored."""
    out = _run_dir(spark, "ride_hourly_summary", out_dir)
    return stored_ride_summary(spark, data_dir, out)


def ride_profiling(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The profiling job: enrich once, report the table shape and all nine profiles.

    The rides are enriched and read once, into the stored hourly summary.
    The shape report (rows, 14 columns, schema) and the nine profiles roll
    up from it; each is written as one CSV file with a header.
    """
    out = _run_dir(spark, "ride_profiling", out_dir)
    enriched = enrichment.add_hour_band(enriched_rides(spark, data_dir))
    summary = stored_ride_summary(spark, data_dir, out)
    shape = summary.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows")).select(
        "rows",
        F.lit(len(enriched.columns)).cast("int").alias("columns"),
        F.lit(enriched.schema.simpleString()).alias("schema"),
    )
    table = profiles.ride_count_profiles_from_summary(summary)

    def write(profile: str, keys: list[str]):
        part = table.filter(F.col("profile") == profile).select(*keys, "trips")
        return lambda: write_report_csv(part, f"{out}/{profile}", keys)

    run_together(
        [lambda: write_report_csv(shape, f"{out}/table_shape", ["rows"])]
        + [write(profile, keys) for profile, (keys, _) in profiles.RIDE_PROFILES.items()]
    )
    return table


def ride_count_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per day of week and pickup hour, rides without pickup left out."""
    return profiles.weekday_hour_counts(enriched_rides(spark, data_dir), "pickup_datetime")


# --------------------------------------------------------------- reports

def ride_volume_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ride volume, floored daily average and month-over-month change."""
    return trends.volume_trend_monthly(ride_facts(spark, data_dir))


def ride_volume_trend_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly ride volume averaged over the months that have rides, with yearly change."""
    return trends.yearly_trip_rates_active_months(ride_facts(spark, data_dir))


def ride_volume_trend_hour_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride volume per plain band with band-over-band change of the hourly average."""
    return trends.volume_trend_hour_band(ride_facts(spark, data_dir), style="plain")


def ride_duration_trend_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly ride duration statistics with change of the mean."""
    return trends.duration_trend(ride_facts(spark, data_dir), "yearly")


def ride_duration_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ride duration statistics with change of the mean."""
    return trends.duration_trend(ride_facts(spark, data_dir), "monthly")


def ride_duration_trend_hour_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride duration statistics per plain band with change of the mean."""
    return trends.duration_trend(ride_facts(spark, data_dir), "hour_band", style="plain")


def _with_pickup(spark, data_dir) -> DataFrame:
    return enriched_rides(spark, data_dir).filter(F.col("pickup_datetime").isNotNull())


def ride_fee_by_company_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides, fee total and mean fee per pickup month and company."""
    agg = _with_pickup(spark, data_dir).groupBy("year", "month", "company").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_fee").alias("fee_sum")
    )
    return agg.withColumn("fee_avg", F.col("fee_sum") / F.col("trips"))


def ride_shared_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rides requesting a shared trip per pickup month."""
    flag = F.col("shared_request_flag")
    agg = _with_pickup(spark, data_dir).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(flag == F.lit("Y")).alias("shared_requests"),
        F.count_if(flag.isNull()).alias("unknown_flags"),
    )
    return agg.withColumn("shared_pct", F.col("shared_requests") / F.col("trips") * 100)


def ride_company_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's share of a month's rides.

    The month total is a window sum over the per-company rows of the month,
    which are already aggregated, so no join is needed.
    """
    counts = _with_pickup(spark, data_dir).groupBy("year", "month", "company").agg(
        F.count(F.lit(1)).alias("trips")
    )
    month_total = F.sum("trips").over(Window.partitionBy("year", "month"))
    return counts.select(
        "year",
        "month",
        "company",
        "trips",
        month_total.alias("month_trips"),
        (F.col("trips") / month_total * 100).alias("share_pct"),
    )


def top_pickup_zones_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup zones of each pickup month."""
    return rankings.top_zones_per_month(ride_history(spark, data_dir), 10)


def ride_duration_quantiles_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile ride minutes per pickup month."""
    known = enriched_rides(spark, data_dir).filter(F.col("duration_min").isNotNull())
    return quantiles_by(
        known, ["year", "month"], "duration_min", {"p50_min": 0.5, "p90_min": 0.9, "p99_min": 0.99}
    )


def ride_fee_quantiles_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile total fee per company."""
    return quantiles_by(
        enriched_rides(spark, data_dir), ["company"], "total_fee", {"p50_fee": 0.5, "p95_fee": 0.95}
    )


def ride_distinct_zone_pairs_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct pickup-to-drop-off zone pairs per pickup month."""
    pickup = F.col("pickup_datetime")
    rides = ride_history(spark, data_dir).filter(pickup.isNotNull()).select(
        F.year(pickup).alias("year"), F.month(pickup).alias("month"), "pulocationid", "dolocationid"
    )
    return approx_distinct_by(rides, ["year", "month"], ["pulocationid", "dolocationid"], "zone_pairs")



def upsert_ride_month_partitions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the legacy then the current delivery into a month-partitioned store.

    Each load replaces only the pickup months it touches; the stored table
    read back after both loads holds every enriched ride once.
    """
    out = _run_dir(spark, "upsert_ride_month_partitions", out_dir)
    deliveries = [table_path(data_dir, RIDE_TABLES["legacy"]), table_path(data_dir, RIDE_TABLES["current"])]
    return upsert_ride_deliveries(spark, f"{out}/store", deliveries)


# --------------------------------------------------------------- reference SQL
#
# DuckDB statements over the stored tables (views ride_trips and
# ride_trips_legacy) stating what the jobs above return.

_RIDE_COLUMNS_SQL = ", ".join(RIDE_COLUMNS)

# Both layouts in one schema; columns a layout lacks are NULL.
RIDE_HISTORY_SQL = f"""
SELECT {_RIDE_COLUMNS_SQL}, source FROM (
  SELECT *, 'legacy' AS source FROM ride_trips_legacy
  UNION ALL BY NAME
  SELECT *, 'current' AS source FROM ride_trips
)
"""

RECONCILE_RIDE_LAYOUTS_SQL = f"SELECT {_RIDE_COLUMNS_SQL} FROM ({RIDE_HISTORY_SQL})"

_ENRICHED_SELECT = """
SELECT pickup_datetime, trip_miles, shared_request_flag, shared_match_flag,
  CAST(floor(date_diff('second', date_trunc('second', pickup_datetime), date_trunc('second', dropoff_datetime)) / 60)
       AS BIGINT) AS duration_min,
  CAST(pickup_datetime AS DATE) AS trip_date,
  CAST(year(pickup_datetime) AS INT) AS year, CAST(month(pickup_datetime) AS INT) AS month,
  CAST(day(pickup_datetime) AS INT) AS day, CAST(dayofweek(pickup_datetime) + 1 AS INT) AS weekday,
  CAST(hour(pickup_datetime) AS INT) AS hour,
  CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber' WHEN 'HV0005' THEN 'Lyft' ELSE 'Others' END AS company,
  coalesce(base_passenger_fare, 0) + coalesce(tolls, 0) + coalesce(bcf, 0) + coalesce(sales_tax, 0)
    + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0) + coalesce(tips, 0) AS total_fee
"""

ENRICH_RIDE_TRIPS_SQL = f"{_ENRICHED_SELECT} FROM ({RIDE_HISTORY_SQL})"

# Prefix giving later statements the views ``history``, ``enriched`` (with
# ``hour_band``) and ``picked`` (enriched rides with a pickup time).
ENRICHED_CTE_SQL = f"""
WITH history AS ({RIDE_HISTORY_SQL}),
enriched AS (
  SELECT *, CASE WHEN hour < 3 THEN '0-3' WHEN hour < 6 THEN '3-6' WHEN hour < 9 THEN '6-9'
                 WHEN hour < 12 THEN '9-12' WHEN hour < 15 THEN '12-15' WHEN hour < 18 THEN '15-18'
                 WHEN hour < 21 THEN '18-21' ELSE '21-24' END AS hour_band
  FROM ({_ENRICHED_SELECT} FROM history)
),
picked AS (SELECT * FROM enriched WHERE pickup_datetime IS NOT NULL)
"""

FEE_SQL = " + ".join(f"coalesce({part}, 0)" for part in FEE_COLUMNS)

RIDE_ROUTE_COSTS_SQL = f"""
WITH rides AS (
  SELECT *, 3 * (hour(pickup_datetime) // 3) AS band, date_trunc('second', pickup_datetime) AS picked
  FROM ({RIDE_HISTORY_SQL}) WHERE pickup_datetime IS NOT NULL
)
SELECT pulocationid, dolocationid, band || '-' || (band + 3) AS hour_band, count(*) AS rides,
  quantile_disc(CAST(floor(date_diff('second', date_trunc('second', request_datetime), picked) / 60) AS BIGINT), 0.5) AS median_wait_min,
  quantile_disc(CAST(floor(date_diff('second', picked, date_trunc('second', dropoff_datetime)) / 60) AS BIGINT), 0.5) AS median_ride_min,
  quantile_disc({FEE_SQL}, 0.5) AS median_fee
FROM rides GROUP BY pulocationid, dolocationid, band
"""

RIDE_ZONE_CAR_GAPS_SQL = f"""
WITH history AS ({RIDE_HISTORY_SQL}),
freed AS (SELECT DISTINCT dolocationid AS zone, dropoff_datetime AS moment FROM history WHERE dropoff_datetime > pickup_datetime)
SELECT pickup_datetime, pulocationid, moment AS last_dropoff,
  date_diff('second', date_trunc('second', moment), date_trunc('second', pickup_datetime)) AS gap_sec
FROM (SELECT * FROM history WHERE pickup_datetime IS NOT NULL) ASOF LEFT JOIN freed ON pulocationid = zone AND pickup_datetime > moment
"""

UPSERT_RIDE_MONTH_PARTITIONS_SQL = ENRICH_RIDE_TRIPS_SQL

PREVIEW_ENRICHED_RIDES_SQL = (
    ENRICHED_CTE_SQL
    + """
SELECT pickup_datetime, trip_miles, shared_request_flag, shared_match_flag, duration_min, trip_date, year,
       month, day, weekday, hour, company, total_fee
FROM enriched
ORDER BY pickup_datetime NULLS FIRST, duration_min NULLS FIRST, total_fee NULLS FIRST, trip_miles NULLS FIRST,
         company NULLS FIRST, shared_request_flag NULLS FIRST, shared_match_flag NULLS FIRST
LIMIT 3
"""
)

DEDUPE_RIDE_TRIPS_SQL = f"SELECT DISTINCT {_RIDE_COLUMNS_SQL} FROM ({RIDE_HISTORY_SQL})"

RIDE_DATA_QUALITY_SQL = f"""
WITH copies AS (
  SELECT {_RIDE_COLUMNS_SQL}, source, count(*) AS n FROM ({RIDE_HISTORY_SQL}) GROUP BY ALL
)
SELECT source, CAST(year(pickup_datetime) AS INT) AS year, CAST(month(pickup_datetime) AS INT) AS month,
  CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS repeated_rows,
  CAST(sum(CASE WHEN dropoff_datetime IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_dropoff,
  CAST(sum(CASE WHEN dropoff_datetime <= pickup_datetime THEN n ELSE 0 END) AS BIGINT) AS non_positive_duration,
  CAST(sum(CASE WHEN pickup_datetime < TIMESTAMP '2019-02-01 00:00:00'
                  OR pickup_datetime >= TIMESTAMP '2022-07-01 00:00:00' THEN n ELSE 0 END) AS BIGINT) AS out_of_range,
  CAST(sum(CASE WHEN hvfhs_license_num IN ('HV0003', 'HV0005') THEN 0 ELSE n END) AS BIGINT) AS unknown_company,
  CAST(sum(CASE WHEN base_passenger_fare < 0 THEN n ELSE 0 END) AS BIGINT) AS negative_fare
FROM copies GROUP BY 1, 2, 3
"""


def _profile_sql(keys: str, counted: str) -> str:
    return ENRICHED_CTE_SQL + f"SELECT {keys}, CAST(count({counted}) AS BIGINT) AS trips FROM enriched GROUP BY {keys}"


RIDE_COUNT_BY_YEAR_COMPANY_SQL = _profile_sql("year, company", "hour")
RIDE_COUNT_BY_YEAR_SQL = _profile_sql("year", "hour")
RIDE_COUNT_BY_MONTH_SQL = _profile_sql("month", "hour")
RIDE_COUNT_BY_HOUR_SQL = _profile_sql("hour", "*")
RIDE_COUNT_BY_HOUR_BAND_SQL = _profile_sql("hour_band", "*")
RIDE_COUNT_BY_YEAR_MONTH_SQL = _profile_sql("year, month", "*")
RIDE_COUNT_SHARED_BY_MONTH_SQL = _profile_sql("year, month, shared_request_flag", "*")
RIDE_COUNT_BY_WEEKDAY_SQL = _profile_sql("weekday", "hour")
RIDE_COUNT_BY_YEAR_WEEKDAY_SQL = _profile_sql("year, weekday", "hour")

_PROFILE_ROWS = [
    ("year_company", "year, company", "hour"),
    ("year", "year", "hour"),
    ("month", "month", "hour"),
    ("hour", "hour", "*"),
    ("hour_band", "hour_band", "*"),
    ("year_month", "year, month", "*"),
    ("shared_by_month", "year, month, shared_request_flag", "*"),
    ("weekday", "weekday", "hour"),
    ("year_weekday", "year, weekday", "hour"),
]
_PROFILE_KEYS = ["year", "month", "weekday", "hour", "hour_band", "company", "shared_request_flag"]


def _profiling_part(name: str, keys: str, counted: str) -> str:
    used = [k.strip() for k in keys.split(",")]
    cols = ", ".join(k if k in used else f"NULL AS {k}" for k in _PROFILE_KEYS)
    return f"SELECT '{name}' AS profile, {cols}, CAST(count({counted}) AS BIGINT) AS trips FROM enriched GROUP BY {keys}"


RIDE_PROFILING_SQL = ENRICHED_CTE_SQL + "\nUNION ALL\n".join(_profiling_part(*p) for p in _PROFILE_ROWS)

RIDE_COUNT_BY_WEEKDAY_HOUR_SQL = (
    ENRICHED_CTE_SQL + "SELECT weekday, hour, CAST(count(*) AS BIGINT) AS trips FROM picked GROUP BY 1, 2"
)

_CHANGE = "coalesce({v} - lag({v}) OVER (ORDER BY {o}), 0) / nullif(lag({v}) OVER (ORDER BY {o}), 0) * 100"

RIDE_VOLUME_TREND_MONTHLY_SQL = ENRICHED_CTE_SQL + """
SELECT year, month, trips, avg_daily_trips, {c} AS change_pct FROM (
  SELECT year, month, CAST(count(*) AS BIGINT) AS trips, CAST(floor(count(*) / max(day)) AS BIGINT) AS avg_daily_trips
  FROM picked GROUP BY year, month)
""".format(c=_CHANGE.format(v="avg_daily_trips", o="year, month"))

RIDE_VOLUME_TREND_YEARLY_SQL = ENRICHED_CTE_SQL + """
, monthly AS (SELECT year, month, count(*) AS n FROM picked GROUP BY 1, 2),
yearly AS (
  SELECT year, CAST(sum(n) AS BIGINT) AS trips, CAST(count(*) AS INT) AS active_months,
         CAST(sum(day(last_day(make_date(year, month, 1)))) AS INT) AS active_days
  FROM monthly GROUP BY year
), rated AS (
  SELECT *, CAST(floor(trips / active_months) AS BIGINT) AS avg_monthly_trips,
         CAST(floor(trips / active_days) AS BIGINT) AS avg_daily_trips FROM yearly
)
SELECT year, trips, active_months, active_days, avg_monthly_trips, avg_daily_trips,
  {m} AS monthly_change_pct, {d} AS daily_change_pct
FROM rated
""".format(m=_CHANGE.format(v="avg_monthly_trips", o="year"), d=_CHANGE.format(v="avg_daily_trips", o="year"))

_BAND_START = "CAST(split_part(hour_band, '-', 1) AS INT)"

RIDE_VOLUME_TREND_HOUR_BAND_SQL = ENRICHED_CTE_SQL + """
SELECT hour_band, trips, avg_hourly_trips, {c} AS change_pct FROM (
  SELECT hour_band, CAST(count(*) AS BIGINT) AS trips, CAST(floor(count(*) / 3) AS BIGINT) AS avg_hourly_trips
  FROM picked GROUP BY hour_band)
""".format(c=_CHANGE.format(v="avg_hourly_trips", o=_BAND_START))


def _ride_duration_sql(keys: str, order: str) -> str:
    return ENRICHED_CTE_SQL + """
SELECT {k}, trips, avg_duration_min, max_duration_min, {c} AS change_pct FROM (
  SELECT {k}, CAST(count(*) AS BIGINT) AS trips, avg(duration_min) AS avg_duration_min,
         max(duration_min) AS max_duration_min
  FROM picked GROUP BY {k})
""".format(k=keys, c=_CHANGE.format(v="avg_duration_min", o=order))


RIDE_DURATION_TREND_YEARLY_SQL = _ride_duration_sql("year", "year")
RIDE_DURATION_TREND_MONTHLY_SQL = _ride_duration_sql("year, month", "year, month")
RIDE_DURATION_TREND_HOUR_BAND_SQL = _ride_duration_sql("hour_band", _BAND_START)

RIDE_FEE_BY_COMPANY_MONTH_SQL = ENRICHED_CTE_SQL + """
SELECT year, month, company, CAST(count(*) AS BIGINT) AS trips, sum(total_fee) AS fee_sum,
       sum(total_fee) / count(*) AS fee_avg
FROM picked GROUP BY 1, 2, 3
"""

RIDE_SHARED_SHARE_MONTHLY_SQL = ENRICHED_CTE_SQL + """
SELECT year, month, CAST(count(*) AS BIGINT) AS trips,
  CAST(sum(CASE WHEN shared_request_flag = 'Y' THEN 1 ELSE 0 END) AS BIGINT) AS shared_requests,
  CAST(sum(CASE WHEN shared_request_flag IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unknown_flags,
  sum(CASE WHEN shared_request_flag = 'Y' THEN 1 ELSE 0 END) / count(*) * 100 AS shared_pct
FROM picked GROUP BY 1, 2
"""

RIDE_COMPANY_SHARE_MONTHLY_SQL = ENRICHED_CTE_SQL + """
SELECT year, month, company, trips, month_trips, trips / month_trips * 100 AS share_pct FROM (
  SELECT year, month, company, CAST(count(*) AS BIGINT) AS trips,
         CAST(sum(count(*)) OVER (PARTITION BY year, month) AS BIGINT) AS month_trips
  FROM picked GROUP BY 1, 2, 3)
"""

RIDE_HOURLY_SUMMARY_SQL = ENRICHED_CTE_SQL + """
SELECT trip_date, hour, company, shared_request_flag, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(duration_min) AS BIGINT) AS duration_count, CAST(sum(duration_min) AS BIGINT) AS duration_sum,
  max(duration_min) AS duration_max, sum(total_fee) AS fee_sum
FROM enriched GROUP BY 1, 2, 3, 4
"""

TOP_PICKUP_ZONES_MONTHLY_SQL = f"""
SELECT * FROM (
  SELECT CAST(year(pickup_datetime) AS INT) AS year, CAST(month(pickup_datetime) AS INT) AS month,
    CAST(row_number() OVER (PARTITION BY year(pickup_datetime), month(pickup_datetime)
                            ORDER BY count(*) DESC, pulocationid) AS INT) AS rank,
    pulocationid, CAST(count(*) AS BIGINT) AS trips
  FROM ({RIDE_HISTORY_SQL}) WHERE pickup_datetime IS NOT NULL
  GROUP BY year(pickup_datetime), month(pickup_datetime), pulocationid
) WHERE rank <= 10
"""
