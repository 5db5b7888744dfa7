"""Ride record deduplication and data-quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.schemas import COMPANY_BY_LICENSE, RIDE_COLUMNS

# Pickup months of the study: from 2019-02-01 up to, not including, 2022-07-01.
STUDY_START = "2019-02-01 00:00:00"
STUDY_END = "2022-07-01 00:00:00"
# The first and last of these months.
STUDY_MONTHS = ((2019, 2), (2022, 6))


def dedupe_rows(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct row over ``columns`` (NULL equal to NULL).

    Each task first combines the copies it holds, so a record repeated very
    many times is reduced to one row per task before the shuffle.
    """
    columns = RIDE_COLUMNS if columns is None else columns
    return rows.select(*columns).dropDuplicates(columns)


def ride_data_quality(rides: DataFrame) -> DataFrame:
    """Fault counts per source layout and pickup (year, month).

    Rows are first grouped by all their columns (copies collapse into one
    row with a multiplicity ``n``); every fault is a property of the row,
    so counting it ``n`` times gives the per-month figures, and the repeat
    count is ``n - 1`` per distinct row.  That is one full grouping of the
    data, combined per task before the shuffle, and a small final roll-up.
    """
    copies = rides.groupBy("source", *RIDE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    n = F.col("n")

    def times(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("long")

    known = F.col("hvfhs_license_num").isin(*COMPANY_BY_LICENSE)
    return copies.groupBy("source", F.year(pickup).alias("year"), F.month(pickup).alias("month")).agg(
        F.sum(n).cast("long").alias("rows"),
        F.sum(n - 1).cast("long").alias("repeated_rows"),
        times(dropoff.isNull()).alias("null_dropoff"),
        times(pickup.isNotNull() & dropoff.isNotNull() & (dropoff <= pickup)).alias("non_positive_duration"),
        times(
            (pickup < F.lit(STUDY_START).cast("timestamp_ntz")) | (pickup >= F.lit(STUDY_END).cast("timestamp_ntz"))
        ).alias("out_of_range"),
        times(~F.coalesce(known, F.lit(False))).alias("unknown_company"),
        times(F.col("base_passenger_fare") < 0).alias("negative_fare"),
    )
