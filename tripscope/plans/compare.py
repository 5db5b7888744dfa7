"""Jobs that compare bike-share with ride-hail trips, and the volume forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.calendar import duration_minutes, plain_hour_band
from tripscope.functions.rides import total_fee
from tripscope.operators import compare, forecast
from tripscope.operators.quality import STUDY_MONTHS
from tripscope.operators.quantiles import medians_by
from tripscope.operators.running import most_under_way_daily
from tripscope.operators.unusual import unusual_days
from tripscope.plans.bike import CLEAN_TRIPS_CTE_SQL as _BIKE_CTE
from tripscope.plans.bike import clean_trips
from tripscope.plans.bike import trip_facts as bike_facts
from tripscope.plans.rides import ENRICHED_CTE_SQL as _RIDE_CTE
from tripscope.plans.rides import FEE_SQL, ride_facts, ride_history
from tripscope.sources.workspace import new_run_dir

# First and last date of the study for each way to travel.
STUDY_DATES = [("bike", "2019-02-01", "2022-05-31"), ("ride", "2019-02-01", "2022-06-30")]


def bike_vs_ride_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bike and ride trip counts per month and the bike share of the two."""
    return compare.monthly_volume_comparison(bike_facts(spark, data_dir), ride_facts(spark, data_dir))


def bike_vs_ride_hour_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bike and ride trip counts in each of the eight three-hour bands."""
    return compare.hour_band_volume_comparison(bike_facts(spark, data_dir), ride_facts(spark, data_dir))


def bike_vs_ride_duration_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean bike and ride trip minutes per month and their ratio."""
    return compare.monthly_duration_comparison(bike_facts(spark, data_dir), ride_facts(spark, data_dir))


def trips_under_way_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most bikes and the most ride-hail cars on the road at once on each date, and when."""
    rides = ride_history(spark, data_dir).filter("dropoff_datetime > pickup_datetime")
    trips = (
        clean_trips(spark, data_dir)
        .select(F.lit("bike").alias("mode"), "start_time", "end_time")
        .union(rides.select(F.lit("ride"), "pickup_datetime", "dropoff_datetime"))
    )
    return most_under_way_daily(trips, ["mode"])


def unusual_trip_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's bike and ride-hail trips beside the usual number on that weekday."""
    study = spark.createDataFrame(STUDY_DATES, "mode string, first string, last string").select(
        "mode", F.to_date("first").alias("first"), F.to_date("last").alias("last")
    )
    bikes = clean_trips(spark, data_dir).select(F.lit("bike").alias("mode"), F.to_date("start_time").alias("trip_date"))
    rides = ride_history(spark, data_dir).select(F.lit("ride"), F.to_date("pickup_datetime"))
    return unusual_days(bikes.union(rides), study)


def commute_by_bike_or_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical door-to-door minutes by bike and by car, and the car's fee, per mile and time of day.

    A bike's distance follows the street grid: 69 miles a degree of latitude
    and 52.3 a degree of longitude.  A ride's minutes begin with its request.
    """
    apart = [F.abs(F.col(f"end_{axis}") - F.col(f"start_{axis}")) for axis in ("lat", "lng")]
    start, pickup, dropoff = F.col("start_time"), F.col("pickup_datetime"), F.col("dropoff_datetime")
    bikes = (
        clean_trips(spark, data_dir)
        .filter((apart[0] > 0) | (apart[1] > 0))
        .select(
            F.floor(apart[0] * 69 + apart[1] * 52.3).alias("miles"),
            plain_hour_band(F.hour(start)).alias("hour_band"),
            F.lit("bike").alias("mode"),
            duration_minutes(start, F.col("end_time")).alias("minutes"),
            F.lit(None).cast("double").alias("fee"),
        )
        .filter("miles IS NOT NULL")
    )
    rides = (
        ride_history(spark, data_dir)
        .filter(pickup.isNotNull() & dropoff.isNotNull() & F.col("trip_miles").isNotNull())
        .select(
            F.floor("trip_miles"),
            plain_hour_band(F.hour(pickup)),
            F.lit("ride"),
            duration_minutes(F.coalesce("request_datetime", pickup), dropoff),
            total_fee(),
        )
    )
    keys = ["miles", "hour_band"]
    typical = medians_by(bikes.union(rides), [*keys, "mode"], ["minutes", "fee"])

    def of(mode: str, value: str):
        return F.max(F.when(F.col("mode") == mode, F.col(value)))

    none = F.lit(0).cast("long")
    return typical.groupBy(*keys).agg(
        F.coalesce(of("bike", "trips"), none).alias("bike_trips"),
        F.coalesce(of("ride", "trips"), none).alias("rides"),
        of("bike", "minutes").cast("long").alias("bike_min"),
        of("ride", "minutes").cast("long").alias("ride_min"),
        of("ride", "fee").alias("ride_fee"),
    )


def ride_monthly_volume_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 6, out_dir: str | None = None
) -> DataFrame:
    """Next months' bike and ride trip volume from trend and monthly seasonality.

    The monthly history (one row per series and month) is built in one
    pass over the trips and stored; the model, which joins that history
    with its own fits several times, then works on the stored copy only.
    """
    out = out_dir.rstrip("/") if out_dir else new_run_dir(spark, "ride_monthly_volume_forecast")
    history = forecast.monthly_series(bike_facts(spark, data_dir), "bike").unionByName(
        forecast.monthly_series(ride_facts(spark, data_dir), "ride")
    )
    history.write.parquet(f"{out}/monthly_history")
    return forecast.forecast_monthly_volume(
        spark.read.parquet(f"{out}/monthly_history"), STUDY_MONTHS[0], STUDY_MONTHS[1], horizon
    )


# --------------------------------------------------------------- reference SQL
#
# DuckDB statements over the stored tables stating what the jobs return.
# They reuse the bike and ride statements' views (``trip`` and ``picked``).

_BOTH_CTE = _BIKE_CTE + "," + _RIDE_CTE.strip()[len("WITH"):]

TRIPS_UNDER_WAY_DAILY_SQL = _BOTH_CTE + """
, trips AS (
  SELECT 'bike' AS mode, start_time, end_time FROM clean
  UNION ALL SELECT 'ride', pickup_datetime, dropoff_datetime FROM history WHERE dropoff_datetime > pickup_datetime
),
midnights AS (SELECT mode, unnest(generate_series(date_trunc('day', min(start_time)), max(end_time), INTERVAL 1 DAY)) AS moment FROM trips GROUP BY mode),
changes AS (
  SELECT mode, start_time AS moment, 1 AS net, 1 AS started FROM trips
  UNION ALL SELECT mode, end_time, -1, 0 FROM trips UNION ALL SELECT mode, moment, 0, 0 FROM midnights
),
moments AS (SELECT mode, moment, sum(net) AS net, sum(started) AS started FROM changes GROUP BY mode, moment),
running AS (SELECT *, sum(net) OVER (PARTITION BY mode ORDER BY moment) AS under_way FROM moments)
SELECT mode, CAST(moment AS DATE) AS trip_date, CAST(sum(started) AS BIGINT) AS trips_started,
  CAST(max(under_way) AS BIGINT) AS peak_trips, CAST(arg_min(moment, (-under_way, moment)) AS TIMESTAMP) AS peak_time
FROM running GROUP BY mode, CAST(moment AS DATE) HAVING max(under_way) > 0
"""

UNUSUAL_TRIP_DAYS_SQL = _BOTH_CTE + """
, counts AS (
  SELECT 'bike' AS mode, CAST(start_time AS DATE) AS trip_date, count(*) AS n FROM clean GROUP BY ALL
  UNION ALL SELECT 'ride', CAST(pickup_datetime AS DATE), count(*) FROM history GROUP BY ALL
),
dates AS (
  SELECT mode, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS trip_date
  FROM (VALUES ('bike', DATE '2019-02-01', DATE '2022-05-31'), ('ride', DATE '2019-02-01', DATE '2022-06-30')) AS study(mode, first, last)
),
daily AS (SELECT d.mode, d.trip_date, coalesce(c.n, 0) AS trips FROM dates d LEFT JOIN counts c ON d.mode = c.mode AND d.trip_date = c.trip_date),
compared AS (
  SELECT d.mode, d.trip_date, d.trips, CASE WHEN count(e.trips) = 8 THEN quantile_disc(e.trips, 0.5) END AS usual_trips
  FROM daily d LEFT JOIN daily e
    ON d.mode = e.mode AND d.trip_date - e.trip_date BETWEEN 7 AND 56 AND (d.trip_date - e.trip_date) % 7 = 0
  GROUP BY d.mode, d.trip_date, d.trips
)
SELECT *, (trips - usual_trips) / nullif(usual_trips, 0) * 100 AS change_pct FROM compared
"""

COMMUTE_BY_BIKE_OR_RIDE_SQL = _BOTH_CTE + f"""
, trips AS (
  SELECT CAST(floor(69 * abs(end_lat - start_lat) + 52.3 * abs(end_lng - start_lng)) AS BIGINT) AS miles, hour(start_time) // 3 * 3 AS band,
    'bike' AS mode, date_diff('second', start_time, end_time) AS seconds, NULL AS fee
  FROM clean WHERE (start_lat, start_lng) <> (end_lat, end_lng) AND start_lat + start_lng + end_lat + end_lng IS NOT NULL
  UNION ALL
  SELECT CAST(floor(trip_miles) AS BIGINT), hour(pickup_datetime) // 3 * 3, 'ride',
    date_diff('second', date_trunc('second', coalesce(request_datetime, pickup_datetime)), date_trunc('second', dropoff_datetime)), {FEE_SQL}
  FROM history WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND trip_miles IS NOT NULL
)
SELECT miles, band || '-' || (band + 3) AS hour_band, count(*) FILTER (mode = 'bike') AS bike_trips, count(*) FILTER (mode = 'ride') AS rides,
  quantile_disc(CAST(floor(seconds / 60) AS BIGINT), 0.5) FILTER (mode = 'bike') AS bike_min,
  quantile_disc(CAST(floor(seconds / 60) AS BIGINT), 0.5) FILTER (mode = 'ride') AS ride_min, quantile_disc(fee, 0.5) FILTER (mode = 'ride') AS ride_fee
FROM trips GROUP BY miles, band
"""

BIKE_VS_RIDE_MONTHLY_SQL = _BOTH_CTE + """
, b AS (SELECT year, month, count(*) AS n FROM trip GROUP BY 1, 2),
r AS (SELECT year, month, count(*) AS n FROM picked GROUP BY 1, 2)
SELECT coalesce(b.year, r.year) AS year, coalesce(b.month, r.month) AS month,
  CAST(coalesce(b.n, 0) AS BIGINT) AS bike_trip_count, CAST(coalesce(r.n, 0) AS BIGINT) AS ride_trip_count,
  coalesce(b.n, 0) / (coalesce(b.n, 0) + coalesce(r.n, 0)) * 100 AS bike_share_pct
FROM b FULL OUTER JOIN r ON b.year = r.year AND b.month = r.month
"""

BIKE_VS_RIDE_HOUR_BAND_SQL = _BOTH_CTE + """
, bands AS (SELECT * FROM (VALUES ('0-3', 0), ('3-6', 1), ('6-9', 2), ('9-12', 3), ('12-15', 4), ('15-18', 5),
                                  ('18-21', 6), ('21-24', 7)) AS t(hour_band, i)),
b AS (SELECT CAST(floor(hour / 3) AS INT) AS i, count(*) AS n FROM trip GROUP BY 1),
r AS (SELECT CAST(floor(hour / 3) AS INT) AS i, count(*) AS n FROM picked GROUP BY 1)
SELECT bands.hour_band, CAST(coalesce(b.n, 0) AS BIGINT) AS bike_trip_count,
       CAST(coalesce(r.n, 0) AS BIGINT) AS ride_trip_count
FROM bands LEFT JOIN b ON b.i = bands.i LEFT JOIN r ON r.i = bands.i
"""

BIKE_VS_RIDE_DURATION_MONTHLY_SQL = _BOTH_CTE + """
, b AS (SELECT year, month, count(*) AS n, avg(duration_min) AS m FROM trip GROUP BY 1, 2),
r AS (SELECT year, month, count(*) AS n, avg(duration_min) AS m FROM picked WHERE duration_min IS NOT NULL
      GROUP BY 1, 2)
SELECT coalesce(b.year, r.year) AS year, coalesce(b.month, r.month) AS month,
  CAST(coalesce(b.n, 0) AS BIGINT) AS bike_trip_count, CAST(coalesce(r.n, 0) AS BIGINT) AS ride_trip_count,
  b.m AS bike_avg_min, r.m AS ride_avg_min, b.m / nullif(r.m, 0) AS ratio
FROM b FULL OUTER JOIN r ON b.year = r.year AND b.month = r.month
"""
