"""Neighbouring places and regional hotspots against a search over all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

from cumulus import jobs
from cumulus.operators.groups import connected_groups
from cumulus.operators.nearby import neighbours


def arc_km(a, b):
    """Great-circle distance of two (latitude, longitude) points, from the angle between their vectors."""
    unit = lambda p: (math.cos(math.radians(p[0])) * math.cos(math.radians(p[1])),
                      math.cos(math.radians(p[0])) * math.sin(math.radians(p[1])), math.sin(math.radians(p[0])))
    u, v = unit(a), unit(b)
    cross = math.dist((0, 0, 0), (u[1] * v[2] - u[2] * v[1], u[2] * v[0] - u[0] * v[2], u[0] * v[1] - u[1] * v[0]))
    return 6371 * math.atan2(cross, sum(x * y for x, y in zip(u, v)))


def test_neighbours_equal_all_pairs(spark):
    rng = random.Random(4)
    points = {f"p{i}": (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for i in range(300)}
    points |= {f"line{i}": (rng.uniform(-20, 20), rng.choice([-1, 1]) * rng.uniform(178, 180)) for i in range(40)}
    points |= {f"pole{i}": (rng.choice([-1, 1]) * rng.uniform(86, 90), rng.uniform(-180, 180)) for i in range(40)}
    points |= {"same1": (10.0, 20.0), "same2": (10.0, 20.0), "north": (90.0, 0.0), "north2": (90.0, 135.0)}
    table = spark.createDataFrame([(k, *p) for k, p in points.items()], "place string, Lat double, Long double")
    want = {(a, b) for a, b in combinations(sorted(points), 2) if arc_km(points[a], points[b]) <= 500}
    found = [tuple(r) for r in neighbours(table, "place", 500).collect()]
    assert len(found) == len(set(found)) and set(found) == want
    assert any(a.startswith("line") for a, _ in want) and ("north", "north2") in want


def test_connected_groups_stay_within_their_graph(spark):
    links = [(1, "b", "a"), (1, "b", "c"), (1, "x", "x"), (2, "c", "d"), (2, "é", "z"), (2, "d", "c")]
    table = spark.createDataFrame(links, "week int, a string, b string")
    found = {(r["week"], r["member"]): (r["first"], r["members"]) for r in connected_groups(table, "week").collect()}
    assert found == {(1, "a"): ("a", 3), (1, "b"): ("a", 3), (1, "c"): ("a", 3), (1, "x"): ("x", 1),
                     (2, "c"): ("c", 2), (2, "d"): ("c", 2), (2, "z"): ("z", 2), (2, "é"): ("z", 2)}


def plain_hotspots(province_daily, geo):
    """The hotspots by their definition, from collected rows."""
    points = {}
    last = lambda v: (v is None, v or 0)
    for r in sorted((r for r in geo if r.Lat is not None), key=lambda r: (last(r.Population), last(r.Lat), last(r.Long))):
        points.setdefault(r.Combined_Key, r)
    series = {}
    for r in province_daily:
        series.setdefault(r.Combined_Key, {})[r.Date] = r.Confirmed
    hot = {}
    for key, days in series.items():
        for week in {d - dt.timedelta(d.weekday()) for d in days}:
            before = [d for d in days if d < week]
            inside = [d for d in days if week <= d < week + dt.timedelta(7)]
            p = points.get(key)
            if before and p and p.Population and p.Long is not None:
                new = days[max(inside)] - days[max(before)]
                if new / (p.Population / 100_000) >= 50:
                    hot.setdefault(week, {})[key] = new
    rows = set()
    for week, places in hot.items():
        left = set(places)
        while left:
            group, queue = set(), [min(left)]
            while queue:
                at = queue.pop()
                group.add(at)
                near = {k for k in left - group if arc_km((points[at].Lat, points[at].Long), (points[k].Lat, points[k].Long)) <= 500}
                queue += near
                group |= near
            left -= group
            rows |= {(week, k, min(group), len(group), places[k]) for k in group}
    return rows


def test_hotspots_equal_search_over_all_pairs(spark, sf001):
    d = jobs.Dashboard.load(spark, sf001)
    want = plain_hotspots(d.province_daily().filter("Date IS NOT NULL").collect(), d.geo().collect())
    found = [tuple(r)[:5] for r in jobs.regional_hotspots(spark, sf001).collect()]
    assert len(found) == len(set(found)) and set(found) == want
    assert any(places > 1 for _, _, _, places, _ in found)
