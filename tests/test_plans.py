"""Physical plans: what Spark will run at scale, checked on small data."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import functions as F

from tripscope.operators import summaries
from tripscope.operators.enrichment import enrich_ride_trips
from tripscope.plans import bike, rides


def _plan(spark, df) -> str:
    view = f"v_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(view)
    return spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {view}").collect()[0][0]


def _nodes(plan: str, name: str) -> int:
    """How many physical operators called ``name`` the formatted plan details."""
    return len(re.findall(rf"^\(\d+\) {re.escape(name)}", plan, re.M))


def test_cleaning_is_one_scan_without_shuffle_or_python(spark, sf001):
    plan = _plan(spark, bike.clean_trips(spark, sf001))
    assert _nodes(plan, "Scan parquet") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "[codegen id" in plan


def test_enrichment_is_one_projection_over_two_scans(spark, sf001):
    plan = _plan(spark, rides.enriched_rides(spark, sf001))
    assert _nodes(plan, "Scan parquet") == 2
    assert "Exchange" not in plan and "Python" not in plan


def test_profile_reads_only_needed_columns_and_aggregates_partially(spark, sf001):
    counts = enrich_ride_trips(rides.ride_history(spark, sf001)).groupBy("year").agg(F.count("hour"))
    plan = _plan(spark, counts)
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas and all("pickup_datetime" in s for s in read_schemas)
    assert not any("driver_pay" in s or "tolls" in s for s in read_schemas)
    assert "partial_count" in plan


def test_bike_summary_reads_the_lines_once(spark, sf001):
    summary = summaries.bike_hourly_summary(bike.clean_trips(spark, sf001))
    plan = _plan(spark, summary)
    assert _nodes(plan, "Scan parquet") == 1
    assert _nodes(plan, "Exchange") == 1
    assert "partial_count" in plan


def test_top_start_points_take_top_k_per_task(spark, sf001):
    plan = _plan(spark, bike.bike_top_start_points(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_hot_copies_are_combined_before_the_shuffle(spark):
    from tripscope.operators.quality import dedupe_rows

    # Made-up records: one record repeated as a third of all rows.
    hot = spark.range(30000).select(F.lit(7).alias("a"), F.lit("x").alias("b"))
    rest = spark.range(60000).select(F.col("id").alias("a"), F.lit("y").alias("b"))
    rows = hot.unionByName(rest).repartition(8)
    distinct = dedupe_rows(rows, ["a", "b"])
    assert distinct.count() == 60001
    plan = _plan(spark, distinct)
    # A partial aggregate in each task, then the shuffle, then the final one.
    assert _nodes(plan, "HashAggregate") == 2
    assert _nodes(plan, "Exchange") >= 1
