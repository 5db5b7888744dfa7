"""Period-over-period change of a report measure."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def previous_value(value: str, order_by: list[Column | str]) -> Column:
    """The previous row's ``value`` over the whole (aggregated) report.

    The window has no partition, so it runs in one task; it is only ever
    applied to reports whose size is bounded by the calendar.
    """
    return F.lag(F.col(value)).over(Window.orderBy(*order_by))


def percent_change(value: str, order_by: list[Column | str]) -> Column:
    """(value - previous) / previous * 100 over rows in ``order_by`` order.

    NULL on the first row and where the previous value is NULL or 0; 0.0
    where only the current value is NULL.
    """
    prev = previous_value(value, order_by)
    return F.try_divide(F.coalesce(F.col(value) - prev, F.lit(0)), prev) * 100
