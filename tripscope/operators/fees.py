"""Estimating ride fees before the ride, from what earlier rides cost.

A fee is mostly a base and a rate per mile.  What was learned is a plain
table: this line, and by how much rides typically differ from it per group of
rides at several levels of detail.  A ride takes the difference of the most
detailed group it belongs to; groups of few rides are not kept, so rides of a
rare route fall back to their pickup zone, then to their company, then to all
rides.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.calendar import plain_hour_band

# The columns that group rides at each level, the most detailed first.
LEVELS = [
    ["pulocationid", "dolocationid", "hour_band"],
    ["pulocationid", "dolocationid"],
    ["pulocationid"],
    ["company"],
    [],
]
ALL_RIDES = len(LEVELS) - 1
# Rides that a group needs for its typical difference to count.
LEAST_RIDES = 200
# ``typical_fee`` is the group's median fee; ``base`` and ``rate`` are the line, the same in every row.
MODEL_SCHEMA = (
    "pulocationid long, dolocationid long, hour_band string, company string, "
    "rides long, typical_fee double, difference double, base double, rate double, level int"
)


def _known_miles() -> Column:
    """The ride's miles where they can be reckoned with."""
    miles = F.col("trip_miles")
    return F.when((miles >= 0) & (miles < float("inf")), miles)


def _price_line(rides: DataFrame, least_rides: int) -> tuple[float, float]:
    """Base and rate per mile of a line through the medians of distance bands.

    Medians keep single extreme fares from bending the line; bands widen with
    the distance.  With too few rides for two bands the line is 0.
    """
    bands = (
        rides.select(_known_miles().alias("miles"), "total_fee")
        .filter("miles IS NOT NULL")
        .groupBy(F.floor(F.log2(F.col("miles") + 1) * 8).alias("band"))
        .agg(F.count("*").alias("rides"), *[F.percentile_approx(c, 0.5, 1000).alias(c) for c in ("miles", "total_fee")])
        .filter(F.col("rides") >= least_rides)
    )
    base, rate = bands.agg(F.regr_intercept("total_fee", "miles"), F.regr_slope("total_fee", "miles")).first()
    return (0.0, 0.0) if base is None or rate is None else (base, rate)


def learn_fees(rides: DataFrame, least_rides: int = LEAST_RIDES) -> DataFrame:
    """The price line, and the typical difference from it per group of rides at every level.

    Typical values are approximate medians, kept as mergeable summaries in
    each task.  The last level is one group and always kept.
    """
    base, rate = _price_line(rides, least_rides)
    columns = [*LEVELS[0], "company"]
    known = rides.withColumns(
        {"hour_band": plain_hour_band(F.hour("pickup_datetime")), "_over": F.col("total_fee") - base - _known_miles() * rate}
    )
    typical = known.groupingSets([[F.col(c) for c in level] for level in LEVELS], *columns).agg(
        *[F.grouping(c).alias(f"_without_{c}") for c in columns],
        F.count("*").alias("rides"),
        F.percentile_approx("total_fee", 0.5, 1000).alias("typical_fee"),
        F.percentile_approx("_over", 0.5, 1000).alias("difference"),
    )

    def is_level(level: list[str]) -> Column:
        return reduce(and_, [F.col(f"_without_{c}") == int(c not in level) for c in columns])

    number = F.coalesce(*[F.when(is_level(level), F.lit(at)) for at, level in enumerate(LEVELS)])
    kept = typical.select(
        *columns, "rides", "typical_fee", "difference", F.lit(base).alias("base"), F.lit(rate).alias("rate"), number.alias("level")
    )
    return kept.filter((F.col("rides") >= least_rides) | (F.col("level") == ALL_RIDES))


def estimate_fees(rides: DataFrame, model: DataFrame) -> DataFrame:
    """Adds ``estimated_fee`` from zones, company, miles and pickup time.

    Rides without known miles are estimated by the typical fee of all rides.
    With a model learned from no rides every estimate is 0.
    """
    out = rides.withColumn("hour_band", plain_hour_band(F.hour("pickup_datetime")))
    for at, level in enumerate(LEVELS[:ALL_RIDES]):
        groups = model.filter(F.col("level") == at).select(
            *[F.col(c).alias(f"_{c}") for c in level], F.col("difference").alias(f"_over_{at}")
        )
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in level])
        out = out.join(groups, same, "left").drop(*[f"_{c}" for c in level])
    # The level of all rides is a single row.
    overall = model.filter(F.col("level") == ALL_RIDES).select(
        "base", "rate", F.col("difference").alias(f"_over_{ALL_RIDES}"), F.col("typical_fee").alias("_typical")
    )
    out = out.join(F.broadcast(overall), F.lit(True), "left")
    over = F.coalesce(*[F.col(f"_over_{at}") for at in range(len(LEVELS))])
    estimate = F.coalesce(F.col("base") + F.col("rate") * _known_miles() + over, "_typical", F.lit(0.0))
    return out.select(*rides.columns, estimate.alias("estimated_fee"))


def fee_errors(estimated: DataFrame, model: DataFrame) -> DataFrame:
    """Rides, their mean absolute error, and that of always estimating the typical fee of all rides."""
    constant = model.filter(F.col("level") == ALL_RIDES).select(F.coalesce("typical_fee", F.lit(0.0)).alias("_constant"))
    return (
        estimated.join(F.broadcast(constant), F.lit(True), "left")
        .agg(
            F.count("*").alias("rides"),
            F.avg(F.abs(F.col("estimated_fee") - F.col("total_fee"))).alias("mean_error"),
            F.avg(F.abs(F.coalesce("_constant", F.lit(0.0)) - F.col("total_fee"))).alias("constant_error"),
        )
        .withColumn("ratio", F.try_divide("mean_error", "constant_error"))
    )
