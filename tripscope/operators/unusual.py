"""Days whose trips differ from the same weekday in the weeks before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEKS_BEFORE = 8


def unusual_days(trip_dates: DataFrame, study: DataFrame) -> DataFrame:
    """Each date's trips beside the usual number on that weekday, per ``mode``.

    ``trip_dates`` holds ``mode`` and ``trip_date`` of every trip, ``study``
    the ``first`` and ``last`` date of each mode; every date between them has
    a row.  ``usual_trips`` is the median of the same weekday in the eight
    weeks before (of an even number of counts the lower middle one).

    Trips are counted before the dates are compared, so the comparison only
    sees one row per mode and date.
    """
    counts = trip_dates.groupBy("mode", "trip_date").agg(F.count("*").alias("trips"))
    dates = study.select("mode", F.explode(F.sequence("first", "last")).alias("trip_date"))
    by_date = Window.partitionBy("mode").orderBy("trip_date")
    daily = dates.join(counts, ["mode", "trip_date"], "left").withColumn("trips", F.coalesce("trips", F.lit(0)))
    earlier = F.array(*[F.lag("trips", 7 * week).over(by_date) for week in range(1, WEEKS_BEFORE + 1)])
    # The oldest of the eight is missing for as long as any of them is.
    usual = F.when(F.lag("trips", 7 * WEEKS_BEFORE).over(by_date).isNotNull(), F.get(F.sort_array(earlier), F.lit((WEEKS_BEFORE - 1) // 2)))
    compared = daily.withColumn("usual_trips", usual)
    change = F.try_divide(F.col("trips") - F.col("usual_trips"), "usual_trips") * 100
    return compared.select("mode", "trip_date", "trips", "usual_trips", change.alias("change_pct"))
