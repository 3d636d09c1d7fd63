"""The search for nearest targets agrees with comparing every pair."""

from __future__ import annotations

import math
import random

from sensorstate.operators.nearest import EARTH_KM, nearest

SCHEMA = "id string, latitude double, longitude double"


def km(a, b):
    x, y = math.radians(b[1] - a[1]), math.radians(b[2] - a[2])
    h = math.sin(x / 2) ** 2 + math.cos(math.radians(a[1])) * math.cos(math.radians(b[1])) * math.sin(y / 2) ** 2
    return 2 * EARTH_KM * math.asin(min(1.0, math.sqrt(h)))


def found(spark, places, targets):
    rows = nearest(spark.createDataFrame(places, SCHEMA), spark.createDataFrame(targets, SCHEMA)).collect()
    assert len({r.id for r in rows}) == len(rows)
    return {r.id: (r.target, r.distance_km) for r in rows}


def test_finds_what_comparing_every_pair_finds(spark):
    rng = random.Random(5)
    anywhere = lambda: (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180))
    # A dense town, a scattered rest, the date line, a pole, and several drones at one spot.
    targets = [(f"t{i}", 52 + rng.gauss(0, 0.01), 13 + rng.gauss(0, 0.01)) for i in range(300)]
    targets += [(f"u{i}", *anywhere()) for i in range(60)]
    targets += [("east", 10.0, 180.0), ("west", 10.0, -180.0), ("pole", 90.0, 77.0), ("b", 1.0, 1.0), ("a", 1.0, 1.0)]
    places = [(f"p{i}", *anywhere()) for i in range(60)] + [(f"q{i}", 52 + rng.gauss(0, 0.02), 13.0) for i in range(40)]
    places += [("line", 10.0, -179.999), ("north", 89.999, -100.0), ("same", 1.0, 1.0), ("again", 1.0, 1.0)]
    got = found(spark, places, targets)
    for p in places:
        want = min((round(km(p, t), 9), t[0]) for t in targets)
        assert (got[p[0]][0], round(got[p[0]][1], 6)) == (want[1], round(want[0], 6))


def test_positions_that_do_not_count(spark):
    nan = float("nan")
    bad = [("n", None, 1.0), ("x", nan, 1.0), ("y", 1.0, nan), ("z", 90.5, 0.0), ("w", 0.0, -181.0)]
    assert found(spark, [("p", 0.0, 0.0), *bad], bad) == {"p": (None, None)}
    assert found(spark, bad, [("t", 0.0, 0.0)]) == {}
    assert found(spark, [("p", 0.0, 0.0)], [*bad, ("", -0.0, 180.0)])["p"][0] == ""
