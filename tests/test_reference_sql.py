"""Every job with an exactly stated result, against its DuckDB statement.

Runs on sf0.01 and on the small table copy with NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from tests.helpers import assert_matches_sql
from tripscope.plans import bike, compare, deliveries, rides
from tripscope.streaming import bike as bike_streams
from tripscope.streaming import rides as ride_streams

CASES = {
    "clean_bike_trips": (bike.clean_bike_trips, bike.CLEAN_BIKE_TRIPS_SQL),
    "bike_line_rejects": (bike.bike_line_rejects, bike.BIKE_LINE_REJECTS_SQL),
    "bike_reject_summary": (bike.bike_reject_summary, bike.BIKE_REJECT_SUMMARY_SQL),
    "bike_reject_trend_monthly": (bike.bike_reject_trend_monthly, bike.BIKE_REJECT_TREND_MONTHLY_SQL),
    "bike_layout_census": (bike.bike_layout_census, bike.BIKE_LAYOUT_CENSUS_SQL),
    "clean_trip_file_roundtrip": (bike.clean_trip_file_roundtrip, bike.CLEAN_TRIP_FILE_ROUNDTRIP_SQL),
    "bike_trip_seconds": (bike.bike_trip_seconds, bike.BIKE_TRIP_SECONDS_SQL),
    "bike_late_trips_by_file": (bike.bike_late_trips_by_file, bike.BIKE_LATE_TRIPS_BY_FILE_SQL),
    "bike_count_profiles": (bike.bike_count_profiles, bike.BIKE_COUNT_PROFILES_SQL),
    "bike_count_total": (bike.bike_count_total, bike.BIKE_COUNT_TOTAL_SQL),
    "bike_count_by_year": (bike.bike_count_by_year, bike.BIKE_COUNT_BY_YEAR_SQL),
    "bike_count_by_month": (bike.bike_count_by_month, bike.BIKE_COUNT_BY_MONTH_SQL),
    "bike_count_by_year_month": (bike.bike_count_by_year_month, bike.BIKE_COUNT_BY_YEAR_MONTH_SQL),
    "bike_count_by_hour": (bike.bike_count_by_hour, bike.BIKE_COUNT_BY_HOUR_SQL),
    "bike_hourly_summary": (bike.bike_hourly_summary, bike.BIKE_HOURLY_SUMMARY_SQL),
    "bike_top_start_points": (bike.bike_top_start_points, bike.BIKE_TOP_START_POINTS_SQL),
    "bike_count_by_weekday_hour": (bike.bike_count_by_weekday_hour, bike.BIKE_COUNT_BY_WEEKDAY_HOUR_SQL),
    "volume_trend_yearly": (bike.volume_trend_yearly, bike.VOLUME_TREND_YEARLY_SQL),
    "volume_trend_monthly": (bike.volume_trend_monthly, bike.VOLUME_TREND_MONTHLY_SQL),
    "volume_trend_hour_band": (bike.volume_trend_hour_band, bike.VOLUME_TREND_HOUR_BAND_SQL),
    "duration_trend_yearly": (bike.duration_trend_yearly, bike.DURATION_TREND_YEARLY_SQL),
    "duration_trend_monthly": (bike.duration_trend_monthly, bike.DURATION_TREND_MONTHLY_SQL),
    "duration_trend_hour_band": (bike.duration_trend_hour_band, bike.DURATION_TREND_HOUR_BAND_SQL),
    "yearly_trip_rates_calendar": (bike.yearly_trip_rates_calendar, bike.YEARLY_TRIP_RATES_CALENDAR_SQL),
    "bike_volume_reports": (bike.bike_volume_reports, bike.BIKE_VOLUME_REPORTS_SQL),
    "bike_duration_reports": (bike.bike_duration_reports, bike.BIKE_DURATION_REPORTS_SQL),
    "stream_clean_bike_lines": (bike_streams.stream_clean_bike_lines, bike.CLEAN_BIKE_TRIPS_SQL),
    "stream_bike_monthly_counts": (bike_streams.stream_bike_monthly_counts, bike.BIKE_MONTHLY_COUNTS_SQL),
    "ride_volume_trend_monthly": (rides.ride_volume_trend_monthly, rides.RIDE_VOLUME_TREND_MONTHLY_SQL),
    "ride_duration_trend_monthly": (rides.ride_duration_trend_monthly, rides.RIDE_DURATION_TREND_MONTHLY_SQL),
    "ride_duration_trend_hour_band": (rides.ride_duration_trend_hour_band, rides.RIDE_DURATION_TREND_HOUR_BAND_SQL),
    "ride_duration_trend_yearly": (rides.ride_duration_trend_yearly, rides.RIDE_DURATION_TREND_YEARLY_SQL),
    "ride_volume_trend_hour_band": (rides.ride_volume_trend_hour_band, rides.RIDE_VOLUME_TREND_HOUR_BAND_SQL),
    "ride_fee_by_company_month": (rides.ride_fee_by_company_month, rides.RIDE_FEE_BY_COMPANY_MONTH_SQL),
    "ride_shared_share_monthly": (rides.ride_shared_share_monthly, rides.RIDE_SHARED_SHARE_MONTHLY_SQL),
    "ride_hourly_summary": (rides.ride_hourly_summary, rides.RIDE_HOURLY_SUMMARY_SQL),
    "ride_company_share_monthly": (rides.ride_company_share_monthly, rides.RIDE_COMPANY_SHARE_MONTHLY_SQL),
    "ride_count_by_weekday_hour": (rides.ride_count_by_weekday_hour, rides.RIDE_COUNT_BY_WEEKDAY_HOUR_SQL),
    "top_pickup_zones_monthly": (rides.top_pickup_zones_monthly, rides.TOP_PICKUP_ZONES_MONTHLY_SQL),
    "reconcile_ride_layouts": (rides.reconcile_ride_layouts, rides.RECONCILE_RIDE_LAYOUTS_SQL),
    "enrich_ride_trips": (rides.enrich_ride_trips, rides.ENRICH_RIDE_TRIPS_SQL),
    "dedupe_ride_trips": (rides.dedupe_ride_trips, rides.DEDUPE_RIDE_TRIPS_SQL),
    "ride_data_quality": (rides.ride_data_quality, rides.RIDE_DATA_QUALITY_SQL),
    "upsert_ride_month_partitions": (rides.upsert_ride_month_partitions, rides.UPSERT_RIDE_MONTH_PARTITIONS_SQL),
    "preview_enriched_rides": (rides.preview_enriched_rides, rides.PREVIEW_ENRICHED_RIDES_SQL),
    "ride_count_by_year_company": (rides.ride_count_by_year_company, rides.RIDE_COUNT_BY_YEAR_COMPANY_SQL),
    "ride_count_by_year": (rides.ride_count_by_year, rides.RIDE_COUNT_BY_YEAR_SQL),
    "ride_count_by_month": (rides.ride_count_by_month, rides.RIDE_COUNT_BY_MONTH_SQL),
    "ride_count_by_hour": (rides.ride_count_by_hour, rides.RIDE_COUNT_BY_HOUR_SQL),
    "ride_count_by_hour_band": (rides.ride_count_by_hour_band, rides.RIDE_COUNT_BY_HOUR_BAND_SQL),
    "ride_count_by_year_month": (rides.ride_count_by_year_month, rides.RIDE_COUNT_BY_YEAR_MONTH_SQL),
    "ride_count_shared_by_month": (rides.ride_count_shared_by_month, rides.RIDE_COUNT_SHARED_BY_MONTH_SQL),
    "ride_count_by_weekday": (rides.ride_count_by_weekday, rides.RIDE_COUNT_BY_WEEKDAY_SQL),
    "ride_count_by_year_weekday": (rides.ride_count_by_year_weekday, rides.RIDE_COUNT_BY_YEAR_WEEKDAY_SQL),
    "ride_profiling": (rides.ride_profiling, rides.RIDE_PROFILING_SQL),
    "stream_enrich_ride_trips": (ride_streams.stream_enrich_ride_trips, rides.ENRICH_RIDE_TRIPS_SQL),
    "stream_ride_hourly_counts": (ride_streams.stream_ride_hourly_counts, ride_streams.RIDE_HOURLY_COUNTS_SQL),
    "stream_dedupe_ride_trips": (ride_streams.stream_dedupe_ride_trips, rides.DEDUPE_RIDE_TRIPS_SQL),
    "bike_vs_ride_monthly": (compare.bike_vs_ride_monthly, compare.BIKE_VS_RIDE_MONTHLY_SQL),
    "bike_vs_ride_hour_band": (compare.bike_vs_ride_hour_band, compare.BIKE_VS_RIDE_HOUR_BAND_SQL),
    "bike_vs_ride_duration_monthly": (compare.bike_vs_ride_duration_monthly, compare.BIKE_VS_RIDE_DURATION_MONTHLY_SQL),
    "ride_volume_trend_yearly": (rides.ride_volume_trend_yearly, rides.RIDE_VOLUME_TREND_YEARLY_SQL),
    "bike_area_balance_daily": (bike.bike_area_balance_daily, bike.BIKE_AREA_BALANCE_DAILY_SQL),
    "bike_demand_bursts": (bike.bike_demand_bursts, bike.BIKE_DEMAND_BURSTS_SQL),
    "ride_route_costs": (rides.ride_route_costs, rides.RIDE_ROUTE_COSTS_SQL),
    "ride_zone_car_gaps": (rides.ride_zone_car_gaps, rides.RIDE_ZONE_CAR_GAPS_SQL),
    "trips_under_way_daily": (compare.trips_under_way_daily, compare.TRIPS_UNDER_WAY_DAILY_SQL),
    "commute_by_bike_or_ride": (compare.commute_by_bike_or_ride, compare.COMMUTE_BY_BIKE_OR_RIDE_SQL),
    "unusual_trip_days": (compare.unusual_trip_days, compare.UNUSUAL_TRIP_DAYS_SQL),
    "load_ride_deliveries": (deliveries.load_ride_deliveries, deliveries.LOAD_RIDE_DELIVERIES_SQL),
    "bike_trip_file_lag": (bike.bike_trip_file_lag, bike.BIKE_TRIP_FILE_LAG_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, odd), odd, sql)
