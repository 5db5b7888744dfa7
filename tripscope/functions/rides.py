"""Ride-hail specific column expressions."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripscope.schemas import COMPANY_BY_LICENSE, FEE_COLUMNS, OTHER_COMPANY


def company_of(code: Column, names: dict[str, str] | None = None, default: str = OTHER_COMPANY) -> Column:
    """Company name of an exact licence code; anything else is ``default``."""
    names = COMPANY_BY_LICENSE if names is None else names
    expr = None
    for license_code, name in names.items():
        cond = code == F.lit(license_code)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def total_fee(parts: list[str] | None = None) -> Column:
    """Fee parts added left to right, a NULL part counting as 0, unrounded."""
    parts = FEE_COLUMNS if parts is None else parts
    return reduce(add, [F.coalesce(F.col(c), F.lit(0.0)) for c in parts])
