"""Nearest places that share a label, exact, on a sphere.

Places are points of the unit sphere in a grid of cubes whose edge shrinks fourfold from level to
level, so poles and the date line need no special case. For every label and location:

1. the finest cube around it that holds more than ``k`` places of the label gives ``k`` others,
   and the farthest of them bounds the distance to look at;
2. all places within that bound lie in at most eight cubes with an edge of twice the bound.

No step compares all places of a label or a city. Of places with the same label and location only
the ``k + 1`` first by id can be anyone's neighbours, so a crowded address stays small.

Points are repeated for every level, which estimates of a table's size don't foresee: joins are merged,
so that no table is collected on the driver because it seemed small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.operators.ranking import top_k_per_group
from murmur.session import work_dir

EARTH_RADIUS_KM = 6371.0
FINEST_LEVEL = 12  # cubes with an edge of less than a metre
_WIDTH = 2.0001  # the one cube of level 0 holds the whole sphere
_MARGIN = 1e-9  # of the unit sphere, far above rounding errors
_SPOT = ["label", "lat", "lon"]
_CUBE = ["label", "level", "cx", "cy", "cz"]


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance of two points in degrees; the same in both directions."""
    across = F.pow(F.sin(F.radians(lat1 - lat2) / 2), 2)
    along = F.pow(F.sin(F.radians(lon1 - lon2) / 2), 2)
    h = across + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * along
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _on_sphere(spots: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return spots.select("*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"),
                        F.sin(lat).alias("z"))


def _cube(coordinate: Column) -> Column:
    """Number of the cube along one axis at the row's level."""
    cubes = F.pow(F.lit(4.0), F.col("level"))
    inside = F.least(F.greatest((coordinate + 1) / _WIDTH, F.lit(0.0)) * cubes, cubes - 1)
    return F.floor(inside).cast("int")


def _at_every_level(points: DataFrame) -> DataFrame:
    levels = F.sequence(F.lit(0), F.lit(FINEST_LEVEL))
    return (points.withColumn("level", F.explode(levels))
            .withColumns({"cx": _cube(F.col("x")), "cy": _cube(F.col("y")), "cz": _cube(F.col("z"))}))


def _chord(a: str, b: str) -> Column:
    return F.sqrt(sum((F.col(f"{a}.{axis}") - F.col(f"{b}.{axis}")) ** 2 for axis in "xyz"))


def _search_radius(spots: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """``spots`` with ``radius``: at least ``k + 1`` places lie within it, or it spans the sphere."""
    full = places.groupBy(*_CUBE).count().where((F.col("count") > k) | (F.col("level") == 0))
    finest = (_at_every_level(spots).join(full.hint("merge"), _CUBE, "left_semi")
              .groupBy(*_SPOT, "x", "y", "z").agg(F.max("level").alias("level")))
    homes = finest.withColumns({"cx": _cube(F.col("x")), "cy": _cube(F.col("y")), "cz": _cube(F.col("z"))})
    same_cube = homes.alias("s").join(places.alias("p").hint("merge"), _CUBE)
    chords = same_cube.select("label", *[F.col(f"s.{c}").alias(c) for c in ("lat", "lon", "x", "y", "z")],
                              F.col("p.id").alias("id"), _chord("s", "p").alias("chord"))
    last = top_k_per_group(chords, [*_SPOT], [F.asc("chord"), F.asc("id")], k + 1)
    found = last.groupBy(*_SPOT, "x", "y", "z").agg(F.max("chord").alias("chord"), F.count(F.lit(1)).alias("n"))
    radius = F.when(F.col("n") > k, F.col("chord") + _MARGIN).otherwise(F.lit(_WIDTH))
    return found.select(*_SPOT, "x", "y", "z", radius.alias("radius"))


def _within_radius(spots: DataFrame, places: DataFrame) -> DataFrame:
    """``(label, lat, lon, id, distance_km)`` of every place within each spot's radius."""
    level = F.floor(F.log(F.lit(_WIDTH) / (2 * F.col("radius"))) / F.log(F.lit(4.0)))
    boxes = spots.withColumn("level", F.least(F.greatest(level, F.lit(0)), F.lit(FINEST_LEVEL)).cast("int"))
    for axis in "xyz":
        low, high = _cube(F.col(axis) - F.col("radius")), _cube(F.col(axis) + F.col("radius"))
        boxes = boxes.withColumn(f"c{axis}", F.explode(F.sequence(low, high)))
    pairs = boxes.alias("s").join(places.alias("p").hint("merge"), _CUBE).where(_chord("s", "p") <= F.col("s.radius"))
    distance = great_circle_km(F.col("s.lat"), F.col("s.lon"), F.col("p.lat"), F.col("p.lon"))
    return pairs.select("label", F.col("s.lat").alias("lat"), F.col("s.lon").alias("lon"),
                        F.col("p.id").alias("id"), distance.alias("distance_km"))


def nearest_sharing_label(places: DataFrame, k: int = 10) -> DataFrame:
    """``(id, rank, other, distance_km)``: the ``k`` nearest others with a common label.

    ``places`` holds ``(id, lat, lon, labels)`` with coordinates in degrees. Ties go by id. Rows
    without an id, coordinates on the globe or a label have no neighbours and are nobody's; a place
    with fewer than ``k`` others of its labels lists them all. An id given twice is one place with
    two addresses, and the nearest counts.
    """
    work_dir(places.sparkSession)
    on_globe = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180) & F.col("id").isNotNull()
    # One name per point: a pole has every longitude, and the date line two.
    lon = F.when(F.abs("lat") == 90, 0.0).when(F.col("lon") == 180, -180.0).otherwise(F.col("lon"))
    labelled = (places.where(on_globe)
                .select("id", (F.col("lat") + 0.0).alias("lat"), (lon + 0.0).alias("lon"),
                        F.explode(F.array_distinct("labels")).alias("label"))
                .where(F.col("label").isNotNull()))
    first = top_k_per_group(labelled.distinct(), _SPOT, [F.asc("id")], k + 1).drop("rank")
    eligible = _on_sphere(first).checkpoint()
    cubes = _at_every_level(eligible)
    spots = _search_radius(eligible.select(*_SPOT, "x", "y", "z").distinct(), cubes, k)
    around = top_k_per_group(_within_radius(spots, cubes), _SPOT, [F.asc("distance_km"), F.asc("id")], k + 1)
    found = (labelled.join(around.drop("rank").withColumnRenamed("id", "other").hint("merge"), _SPOT)
             .where(F.col("id") != F.col("other"))
             .groupBy("id", "other").agg(F.min("distance_km").alias("distance_km")))
    ranked = top_k_per_group(found, ["id"], [F.asc("distance_km"), F.asc("other")], k)
    return ranked.select("id", F.col("rank").cast("int"), "other", "distance_km")
