"""Durations, calendar parts, period keys and hour bands.

Trip times are zone-less wall-clock values (``timestamp_ntz``).  Seconds
are counted from the calendar fields, never through the session time zone,
so results do not change with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripscope.schemas import (
    INDEXED_HOUR_BANDS,
    INDEXED_NULL_BAND,
    PLAIN_HOUR_BANDS,
    PLAIN_NULL_BAND,
)

SECONDS_PER_DAY = 86400


def whole_seconds(ts: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 of a wall-clock time, fraction cut off.

    Built from the date and the time-of-day fields so that the cut is a
    floor for every date, before 1970 included.
    """
    return (
        F.unix_date(F.to_date(ts)).cast("long") * SECONDS_PER_DAY
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )


def local_to_utc(ts: Column, zone: str) -> Column:
    """Wall-clock time in ``zone`` as the UTC wall-clock time of the same instant.

    A time inside the hour skipped in spring moves forward by the gap; a
    time occurring twice in autumn takes its first occurrence.
    """
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), ts)


def duration_seconds(start: Column, end: Column, zone: str | None = None) -> Column:
    """Signed whole seconds from ``start`` to ``end`` (each cut to whole seconds).

    Without ``zone`` the difference is taken on the wall clock; with it,
    both times are read as local times of ``zone``.
    """
    if zone is not None:
        start, end = local_to_utc(start, zone), local_to_utc(end, zone)
    return whole_seconds(end) - whole_seconds(start)


def duration_minutes(start: Column, end: Column, zone: str | None = None) -> Column:
    """Whole minutes, floored, so 59 s is 0 and -30 s is -1."""
    return F.floor(duration_seconds(start, end, zone) / 60)


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Date, year, month, day of month, weekday (1 = Sunday) and hour."""
    return {
        "trip_date": F.to_date(ts),
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "weekday": F.dayofweek(ts),
        "hour": F.hour(ts),
    }


def period_keys(ts: Column) -> dict[str, Column]:
    """Zero-padded text keys cut from the time written as yyyy-MM-dd HH:mm:ss."""
    text = ts.cast("string")
    return {
        "year_key": F.substring(text, 1, 4),
        "month_key": F.substring(text, 6, 2),
        "year_month_key": F.substring(text, 1, 7),
        "hour_key": F.substring(text, 12, 2),
    }


def _band(hour: Column, labels: list[str], null_label: str) -> Column:
    index = F.floor(hour / 3).cast("int")
    return F.coalesce(F.get(F.array(*[F.lit(x) for x in labels]), index), F.lit(null_label))


def indexed_hour_band(hour: Column) -> Column:
    """Numbered three-hour band label ('1. 0-3' ... '8. 21-24')."""
    return _band(hour, INDEXED_HOUR_BANDS, INDEXED_NULL_BAND)


def plain_hour_band(hour: Column) -> Column:
    """Plain three-hour band label ('0-3' ... '21-24')."""
    return _band(hour, PLAIN_HOUR_BANDS, PLAIN_NULL_BAND)


def band_start_hour(band: Column) -> Column:
    """First hour of a plain or numbered band label, for ordering plain labels."""
    return F.regexp_extract(band, r"([0-9]+)-[0-9]+\z", 1).cast("int")
