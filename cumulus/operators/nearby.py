"""Distance join of places on the earth, through a grid of cubes around it."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def sphere_distance(lat1: Column, long1: Column, lat2: Column, long2: Column, radius: float = EARTH_KM) -> Column:
    """Length of the arc between two points given in degrees (haversine formula)."""
    half = lambda a, b: F.sin(F.radians(b - a) / 2)
    h = half(lat1, lat2) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(long1, long2) ** 2
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def neighbours(places: DataFrame, key: str, km: float, lat: str = "Lat", long: str = "Long") -> DataFrame:
    """All pairs (a, b), a < b, of places at most `km` apart; `key` is unique and coordinates are in degrees.

    The grid divides space, not the map, so places on both sides of the date line
    or around a pole are near each other like any others.  An arc is never shorter
    than the straight line, so neighbours lie in the same cube or in adjacent ones.
    """
    phi, theta = F.radians(lat), F.radians(long)
    axes = {"x": F.cos(phi) * F.cos(theta), "y": F.cos(phi) * F.sin(theta), "z": F.sin(phi)}
    cells = places.select(key, lat, long, *[F.floor(c * (EARTH_KM / km)).alias(a) for a, c in axes.items()])
    around = F.array(*[F.struct(*[F.lit(d).alias(f"d{a}") for a, d in zip(axes, step)]) for step in product((-1, 0, 1), repeat=3)])
    left = cells.select(F.col(key).alias("a"), F.col(lat).alias("lat1"), F.col(long).alias("long1"), *axes, F.inline(around))
    left = left.select("a", "lat1", "long1", *[(F.col(a) + F.col(f"d{a}")).alias(a) for a in axes])
    right = cells.select(F.col(key).alias("b"), F.col(lat).alias("lat2"), F.col(long).alias("long2"), *axes)
    near = sphere_distance(F.col("lat1"), F.col("long1"), F.col("lat2"), F.col("long2")) <= km
    return left.join(right, list(axes)).filter((F.col("a") < F.col("b")) & near).select("a", "b")
