"""Regional outbreaks: neighbouring places with high weekly incidence, across borders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.dates import week_start
from cumulus.functions.ratios import per_scaled
from cumulus.operators.groups import connected_groups
from cumulus.operators.joins import small_side
from cumulus.operators.nearby import neighbours
from cumulus.operators.series import first_nulls_last

HOT_PER_100K = 50
NEAR_KM = 500


def place_points(geo: DataFrame) -> DataFrame:
    """One located row per place key: Population, Lat and Long of the first by these, nulls last."""
    best = first_nulls_last(("Population", "Lat", "Long")).alias("p")
    located = geo.filter(F.col("Lat").isNotNull() & F.col("Combined_Key").isNotNull())
    return located.groupBy("Combined_Key").agg(best).select("Combined_Key", "p.Population", "p.Lat", "p.Long")


def weekly_new_cases(province_daily: DataFrame) -> DataFrame:
    """Per place key and week with a report: the rise of Confirmed since the key's last report before that week."""
    weeks = province_daily.filter(F.col("Date").isNotNull()).groupBy("Combined_Key", week_start(F.col("Date")).alias("Week_start"))
    last = weeks.agg(F.max_by("Confirmed", "Date").alias("Confirmed"))
    before = F.lag("Confirmed").over(Window.partitionBy("Combined_Key").orderBy("Week_start"))
    return last.select("Week_start", "Combined_Key", (F.col("Confirmed") - before).alias("New_cases"))


def regional_hotspots(province_daily: DataFrame, geo: DataFrame, per_100k: float = HOT_PER_100K, km: float = NEAR_KM) -> DataFrame:
    """Per week, the places with at least `per_100k` new cases per 100,000 residents, and their hotspot.

    Hot places of one week at most `km` apart belong to one hotspot, named after its
    smallest key; Places is the number of its members.  Which places are near
    each other is found once for the lookup, not once a week.
    """
    points = place_points(geo)
    rate = per_scaled(F.col("New_cases"), F.col("Population"), 100_000)
    hot = (
        weekly_new_cases(province_daily).join(small_side(points, bounded_by=geo), "Combined_Key")
        .withColumn("Week_per_100k", rate).filter((F.col("Week_per_100k") >= per_100k) & F.col("Long").isNotNull())
        .select("Week_start", "Combined_Key", "New_cases", "Week_per_100k")
    )
    near = neighbours(points.filter(F.col("Long").isNotNull()), "Combined_Key", km)
    keys = hot.select("Week_start", F.col("Combined_Key").alias("a"))
    # A hot place keeps only those neighbours that are hot in the same week; its link to itself always stays.
    links = keys.join(near, "a").join(keys.withColumnRenamed("a", "b"), ["Week_start", "b"]).select("Week_start", "a", "b")
    groups = connected_groups(links.unionByName(keys.withColumn("b", F.col("a"))), "Week_start")
    return hot.join(groups.withColumnRenamed("member", "Combined_Key"), ["Week_start", "Combined_Key"]).select(
        "Week_start", "Combined_Key", F.col("first").alias("Hotspot"), F.col("members").alias("Places"), "New_cases", "Week_per_100k"
    )
