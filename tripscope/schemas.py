"""Schemas, layouts and fixed lookup values of the trip data."""

from __future__ import annotations

from pyspark.sql import types as T

# Clean bike trip: six typed columns, in the order they are stored.
CLEAN_TRIP_COLUMNS = ["start_time", "end_time", "start_lat", "start_lng", "end_lat", "end_lng"]

CLEAN_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("start_lat", T.DoubleType()),
        T.StructField("start_lng", T.DoubleType()),
        T.StructField("end_lat", T.DoubleType()),
        T.StructField("end_lng", T.DoubleType()),
    ]
)

# Raw bike export line as a table row.
BIKE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# Field positions (counting from 0) of the two bike export layouts:
# field count, header marker in field 0, start and end time fields,
# and the four coordinate fields start_lat, start_lng, end_lat, end_lng.
CURRENT_LAYOUT = {
    "name": "current",
    "fields": 13,
    "header_marker": "ride",
    "times": (2, 3),
    "coordinates": (8, 9, 10, 11),
}
LEGACY_LAYOUT = {
    "name": "legacy",
    "fields": 15,
    "header_marker": "duration",
    "times": (1, 2),
    "coordinates": (5, 6, 9, 10),
}

# Cleaning outcomes, in the order the checks run.  A kept line has none.
REJECT_REASONS = ["field_count", "header", "bad_timestamp", "non_positive_duration"]
KEPT = "kept"
OUTCOMES = [KEPT] + REJECT_REASONS

# Ride-hail trip record, both delivery layouts widened to one schema.
RIDE_SCHEMA = T.StructType(
    [
        T.StructField("hvfhs_license_num", T.StringType()),
        T.StructField("dispatching_base_num", T.StringType()),
        T.StructField("originating_base_num", T.StringType()),
        T.StructField("request_datetime", T.TimestampNTZType()),
        T.StructField("on_scene_datetime", T.TimestampNTZType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("pulocationid", T.LongType()),
        T.StructField("dolocationid", T.LongType()),
        T.StructField("trip_miles", T.DoubleType()),
        T.StructField("base_passenger_fare", T.DoubleType()),
        T.StructField("tolls", T.DoubleType()),
        T.StructField("bcf", T.DoubleType()),
        T.StructField("sales_tax", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("tips", T.DoubleType()),
        T.StructField("driver_pay", T.DoubleType()),
        T.StructField("shared_request_flag", T.StringType()),
        T.StructField("shared_match_flag", T.StringType()),
        T.StructField("access_a_ride_flag", T.StringType()),
        T.StructField("wav_request_flag", T.StringType()),
        T.StructField("wav_match_flag", T.StringType()),
    ]
)
RIDE_COLUMNS = [f.name for f in RIDE_SCHEMA.fields]

# Fee parts of a ride, in the order they are added into total_fee.
FEE_COLUMNS = [
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
]

# Columns every ride delivery must carry; airport_fee only exists from 2022.
REQUIRED_RIDE_COLUMNS = ["pickup_datetime", "dropoff_datetime", "hvfhs_license_num"] + [
    c for c in FEE_COLUMNS if c != "airport_fee"
]

# Licence code to company name; any other code, NULL included, is "Others".
COMPANY_BY_LICENSE = {"HV0003": "Uber", "HV0005": "Lyft"}
OTHER_COMPANY = "Others"

# Enriched ride: input columns that pass through, then the derived ones.
ENRICHED_RIDE_SCHEMA = T.StructType(
    [
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("trip_miles", T.DoubleType()),
        T.StructField("shared_request_flag", T.StringType()),
        T.StructField("shared_match_flag", T.StringType()),
        T.StructField("duration_min", T.LongType()),
        T.StructField("trip_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("company", T.StringType()),
        T.StructField("total_fee", T.DoubleType()),
    ]
)
ENRICHED_RIDE_COLUMNS = [f.name for f in ENRICHED_RIDE_SCHEMA.fields]

# Three-hour bands of the day.  Bike reports use numbered labels that sort
# in time order; ride reports use plain labels.  A NULL hour falls into the
# fallback band of each style.
INDEXED_HOUR_BANDS = [
    "1. 0-3",
    "2. 3-6",
    "3. 6-9",
    "4. 9-12",
    "5. 12-15",
    "6. 15-18",
    "7. 18-21",
    "8. 21-24",
]
INDEXED_NULL_BAND = "2. 3-6"
PLAIN_HOUR_BANDS = ["0-3", "3-6", "6-9", "9-12", "12-15", "15-18", "18-21", "21-24"]
PLAIN_NULL_BAND = "21-24"

# Months and days each study year is divided by in the yearly volume
# report: (months, days) per year; other years have no divisor.
STUDY_YEAR_DIVISORS = {2019: (11, 333), 2020: (12, 365), 2021: (12, 365), 2022: (5, 150)}

# Label of the single row of the total bike trip count.
TOTAL_RECORDS_LABEL = "Total number of records: "

# Time layout of stored clean trips.
TRIP_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
