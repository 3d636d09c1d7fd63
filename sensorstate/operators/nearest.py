"""The nearest of many targets for each of many places on Earth, without pairing all of them.

Positions become points on a sphere of radius one, and cubes around these points form a tree.  The
search goes down that tree for all places at once: in each round a place keeps only the cubes that
may hold a target as near as the nearest it has seen.  So each place meets a few cubes in a round
and a few targets at the end, however far away they are, and the date line and the poles are no edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorstate.session import ensure_checkpoint_dir

EARTH_KM = 6371.0
AXES = ("x", "y", "z")
# Each round halves the cubes' sides so many times.
HALVINGS = 2
# Cubes are split until none holds more positions than this, or a side is about a centimetre.
MOST_IN_CUBE, MOST_HALVINGS = 32, 30
# Squared distances on the unit sphere that differ by less count as equal while cubes are left out.
SLACK = 1e-12
# Distances in km are compared at this many decimals, so that rounding doesn't break ties.
DECIMALS = 9


def located(rows: DataFrame) -> DataFrame:
    """The rows whose ``latitude`` and ``longitude`` are on the globe, with ``x``, ``y`` and ``z``."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return (rows.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
            .withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}))


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance by the haversine formula."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cube(halvings: int) -> list[Column]:
    """Which cube a point is in, as one number for each axis."""
    n = 2 ** halvings
    return [F.least(F.floor((F.col(a) + 1) / 2 * n), F.lit(n - 1)).cast("long").alias(f"c{a}") for a in AXES]


def _squares(gaps: list[Column]) -> Column:
    return sum((g * g for g in gaps[1:]), gaps[0] * gaps[0])


def nearest(places: DataFrame, targets: DataFrame) -> DataFrame:
    """``(id, target, distance_km)`` for each row of ``places`` that has a position.

    Both tables have ``id``, ``latitude`` and ``longitude``.  Of equally near targets the first ID in
    byte order is taken.  Rows with a missing or impossible position don't count; without any target,
    ``target`` and ``distance_km`` are NULL.
    """
    ensure_checkpoint_dir(places.sparkSession)
    here = located(places).select("id", "latitude", "longitude", *AXES).checkpoint()
    # Those at one position share one search.
    points = (located(targets).groupBy("latitude", "longitude", *AXES).agg(F.min("id").alias("target"))
              .withColumnsRenamed({"latitude": "target_lat", "longitude": "target_lon"}).checkpoint())
    spot = ["latitude", "longitude", *AXES]
    root = F.struct(*(F.lit(0).cast("long").alias(f"c{a}") for a in AXES))
    asked = here.select(*spot).distinct().withColumn("cubes", F.array(root))
    halvings, fullest = 0, points.count()
    while fullest > MOST_IN_CUBE and halvings < MOST_HALVINGS:
        halvings += HALVINGS
        side = 2.0 / 2 ** halvings
        cubes = (points.groupBy(*_cube(halvings)).agg(F.min(F.struct(*AXES)).alias("one"), F.count("*").alias("n"))
                 .withColumn("parent", F.struct(*(F.shiftright(f"c{a}", HALVINGS).alias(f"c{a}") for a in AXES))).checkpoint())
        fullest = cubes.agg(F.max("n")).first()[0]
        # From a place to a target in the cube, and to the cube's closest point.
        seen = _squares([F.col(a) - F.col(f"one.{a}") for a in AXES])
        low = {a: F.col(f"c{a}") * side - 1 for a in AXES}
        least = _squares([F.greatest(low[a] - F.col(a), F.col(a) - low[a] - side, F.lit(0.0)) for a in AXES])
        met = asked.select(*spot, F.explode("cubes").alias("parent")).join(cubes, "parent")
        asked = (met.groupBy(*spot).agg(F.min(seen).alias("seen"), F.collect_list(F.struct(
            least.alias("least"), F.struct(*(f"c{a}" for a in AXES)).alias("cube"))).alias("all"))
            .select(*spot, F.expr(f"transform(filter(all, c -> c.least <= seen + {SLACK}), c -> c.cube)").alias("cubes")).checkpoint())
    away = distance_km(F.col("latitude"), F.col("longitude"), F.col("target_lat"), F.col("target_lon"))
    leaves = points.select("target", "target_lat", "target_lon", F.struct(*_cube(halvings)).alias("cube"))
    best = (asked.select("latitude", "longitude", F.explode("cubes").alias("cube")).join(leaves, "cube")
            .groupBy("latitude", "longitude")
            .agg(F.min(F.struct(F.round(away, DECIMALS).alias("about"), "target", away.alias("distance_km"))).alias("best")))
    return (here.join(best, ["latitude", "longitude"], "left")
            .select("id", F.col("best.target").alias("target"), F.col("best.distance_km").alias("distance_km")))
