"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# No part of a key has more than about this fraction of all rows.
PARTS = 1_000


def join_in_parts(rows: DataFrame, values: DataFrame, key: str, spread: Column) -> DataFrame:
    """Inner join of `rows` with `values`, which has one row for each key and in `n` the number of its `rows`.

    A key with more than 1 / PARTS of all rows is cut into parts by the hash
    `spread` of the row, and its value is copied to each part.  Fewer than PARTS
    keys can be that large, so the table of them is always small enough to broadcast.
    """
    total = values.agg(F.sum("n")).first()[0] or 1
    parts = F.ceil(F.col("n") * PARTS / total)
    large = values.select(key, parts.alias("hot_parts")).filter("hot_parts > 1")
    dealt = rows.join(F.broadcast(large), key, "left").withColumn(
        "hot_part", F.pmod(spread, F.coalesce("hot_parts", F.lit(1).cast("bigint")))
    )
    copied = values.withColumn("hot_part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
    return dealt.join(copied.drop("n"), [key, "hot_part"]).drop("hot_part", "hot_parts")
