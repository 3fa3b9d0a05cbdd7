"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.storage import stored


def _nearest_roots(links: DataFrame) -> DataFrame:
    """Each node with the smallest node it is linked to, itself included: (node, root)."""
    return links.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("root"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("other", "node")).toDF("node", "other")
    return (
        both.join(_nearest_roots(both), "node").filter(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.col("root").alias("other"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    near = links.join(_nearest_roots(links), "node")
    return (
        near.select(F.explode(F.array(F.col("node"), F.col("other"))).alias("node"), F.col("root").alias("other"))
        .filter(F.col("node") != F.col("other")).distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node of its component.

    `links` has two bigint columns; their names do not matter.  The result is
    (node, root); nodes without a link to another node are absent.  Links are
    moved towards the smallest node in alternating steps until every component
    is a star around it, which takes a number of steps that grows with the
    logarithm of the component size.  Each step is a join and an aggregate over
    the links; no component is ever gathered in one task.
    """
    a, b = (F.col(f"`{c}`").cast("bigint") for c in links.columns[:2])
    links = stored(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .filter("node != other").distinct(), "links",
    )
    mark = None
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        last, mark = mark, links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
        ).first()
        if mark == last:
            return links.select("node", F.col("other").alias("root"))
