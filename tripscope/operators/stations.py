"""Stations from start points that lie near each other.

Points are placed on the sphere in three dimensions and dealt to cubes so
small that all points of one cube are near each other.  Only the question
whether two neighbouring cubes hold near points is left.  It is answered from
boxes around a few of their points at a time; single points are compared only
where two boxes lie neither surely within nor surely beyond the limit.  So the
work grows with the area covered, not with the square of the points in a
crowded place.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators.components import linked_groups
from tripscope.sources.workspace import new_run_dir

EARTH_RADIUS = 6_371_000.0
AXES = ["x", "y", "z"]
# Cubes are numbered along each axis; their three numbers share one 64-bit id.
AXIS_CUBES = 1 << 20
BOXES_PER_AXIS = 8
# Metres by which a distance between boxes may be off.
ROUNDING = 1e-5


def great_circle(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Metres between two points on the sphere."""
    half_lat, half_lng = F.radians(lat_b - lat_a) / 2, F.radians(lng_b - lng_a) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(half_lng), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _place(points: DataFrame, limit: float) -> DataFrame:
    """Adds metres along three axes, and the ``cube`` and ``box`` of every point."""
    lat, lng = F.radians("start_lat"), F.radians("start_lng")
    places = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    # The diagonal of a cube is a little shorter than the limit.
    side = limit * 0.999 / 3**0.5
    placed = points.withColumns({axis: place * EARTH_RADIUS for axis, place in places.items()})

    def number(width: float, most: int) -> Column:
        return reduce(lambda so_far, axis: so_far * most + F.pmod(F.floor(F.col(axis) / width), F.lit(most)), AXES, F.lit(0).cast("long"))

    return placed.withColumns({"cube": number(side, AXIS_CUBES), "box": number(side / BOXES_PER_AXIS, BOXES_PER_AXIS)})


def _near_cubes(placed: DataFrame, limit: float) -> DataFrame:
    """Pairs ``(a, b)`` of different cubes that hold points within ``limit`` metres of each other."""
    ends = [f(axis).alias(f"{name}_{axis}") for axis in AXES for name, f in (("low", F.min), ("high", F.max))]
    boxes = placed.groupBy("cube", "box").agg(*ends)
    # A cube is more than half as wide as the limit: nothing nearer lies three cubes away.
    steps = [reduce(lambda so_far, step: so_far * AXIS_CUBES + step, offset) for offset in product(range(-2, 3), repeat=3)]
    ahead = F.array(*[F.lit(step).cast("long") for step in steps if step > 0])
    first = boxes.select(*[F.col(c).alias(f"a_{c}") for c in boxes.columns], F.explode(ahead).alias("step")).withColumn(
        "cube", F.col("a_cube") + F.col("step")
    )

    def apart(axis: str, farthest: bool) -> Column:
        over, under = F.col(f"a_high_{axis}") - F.col(f"low_{axis}"), F.col(f"high_{axis}") - F.col(f"a_low_{axis}")
        return F.greatest(over, under) if farthest else F.greatest(-over, -under, F.lit(0.0))

    def distance(farthest: bool) -> Column:
        return F.sqrt(reduce(add, [F.pow(apart(axis, farthest), 2) for axis in AXES]))

    pairs = first.join(boxes, "cube").select(
        "a_cube", "a_box", "cube", "box", distance(False).alias("nearest"), distance(True).alias("farthest")
    )
    possible = pairs.filter(F.col("nearest") <= limit + ROUNDING)
    judged = possible.groupBy("a_cube", "cube").agg(
        F.min("farthest").alias("surest"), F.collect_list(F.struct("a_box", "box")).alias("boxes")
    )
    sure = F.col("surest") <= limit - ROUNDING
    # At most BOXES_PER_AXIS^3 boxes a cube are listed, however many points they hold.
    unsure = judged.filter(~sure).select("a_cube", "cube", F.inline("boxes"))
    columns = ["cube", "box", "start_lat", "start_lng"]
    points = placed.select(*columns)
    others = points.select(*[F.col(c).alias(f"a_{c}") for c in columns])
    metres = great_circle(F.col("a_start_lat"), F.col("a_start_lng"), F.col("start_lat"), F.col("start_lng"))
    compared = unsure.join(others, ["a_cube", "a_box"]).join(points, ["cube", "box"]).filter(metres <= limit)
    return judged.filter(sure).select(F.col("a_cube").alias("a"), F.col("cube").alias("b")).union(compared.select("a_cube", "cube").distinct())


def start_stations(spark: SparkSession, trips: DataFrame, limit: float = 100.0) -> DataFrame:
    """Every exact start point with its trips and the station it belongs to.

    A station is all points connected by steps of at most ``limit`` metres.
    It is named by its point with the most trips (ties: the smaller latitude,
    then longitude).
    """
    folder = new_run_dir(spark, "stations")
    counted = trips.filter("start_lat IS NOT NULL AND start_lng IS NOT NULL").groupBy("start_lat", "start_lng").agg(F.count("*").alias("trips"))
    placed = _place(counted, limit)
    placed.write.parquet(f"{folder}/points")
    points = spark.read.schema(placed.schema).parquet(f"{folder}/points")

    links = _near_cubes(points, limit)
    links.write.parquet(f"{folder}/links")
    links = spark.read.schema("a long, b long").parquet(f"{folder}/links")
    cubes = points.select(F.col("cube").alias("node")).distinct()
    heads = linked_groups(spark, cubes, links, f"{folder}/groups").select(F.col("node").alias("cube"), "head")

    in_station = points.join(heads, "cube")
    busiest = F.min(F.struct((-F.col("trips")).alias("less"), "start_lat", "start_lng"))
    stations = in_station.groupBy("head").agg(busiest.alias("top"), F.sum("trips").alias("station_trips"))
    return in_station.join(stations, "head").select(
        "start_lat",
        "start_lng",
        "trips",
        F.col("top.start_lat").alias("station_lat"),
        F.col("top.start_lng").alias("station_lng"),
        "station_trips",
    )
