"""Operators over cumulative series: grouped sums, report-to-report deltas, latest values and lookbacks.

A series is keyed by an entity (country, place) and ordered by report date.  Each
entity's series holds one row per report date, so windows partitioned by entity
stay bounded by the number of dates however large the feed grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.ratios import sum0

MEASURES = ("Confirmed", "Deaths", "Active")


def grouped_sum0(df: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES,
                 zero_when_empty: bool = True) -> DataFrame:
    """One row per key combination (NULL keys form their own group); sums are 0 when all values are NULL
    (NULL if zero_when_empty is False)."""
    return df.groupBy(*keys).agg(*[sum0(m, zero_when_empty).alias(m) for m in measures])


def with_deltas(df: DataFrame, entity: Sequence[str], order: str = "Date",
                pairs: Sequence[tuple[str, str]] = (("Confirmed", "New_cases"), ("Deaths", "New_deaths"))) -> DataFrame:
    """Add value minus the entity's previous row (by `order`); NULL on the first row, gaps not filled."""
    w = Window.partitionBy(*entity).orderBy(order)
    return df.withColumns({out: F.col(src) - F.lag(src, 1).over(w) for src, out in pairs})


def last_non_null(value: str, order: str = "Date") -> Column:
    """The value on the latest `order` where it is not NULL (an ordered, null-skipping 'last')."""
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def value_at_row_from_end(value: str, rn: str, k: int) -> Column:
    """Aggregate: the value on the row whose descending row number is k (NULL if there is none)."""
    return F.max(F.when(F.col(rn) == k, F.col(value)))


def rows_from_end(entity: Sequence[str], order: str = "Date") -> Column:
    """1 on each entity's latest row, 2 on the one before, ..."""
    return F.row_number().over(Window.partitionBy(*entity).orderBy(F.col(order).desc()))


def lookback(df: DataFrame, entity: Sequence[str], offsets: dict[int, dict[str, str]],
             order: str = "Date", latest: Sequence[str] = ("Confirmed", "Deaths", "Active"),
             constant: Sequence[str] = ()) -> DataFrame:
    """One row per entity: the latest non-null values and the values `n` reports back.

    `offsets` maps n to {source column: output column}; the value comes from the
    (n+1)-th row counting back from the entity's latest row.  `constant` columns
    hold one value per entity; they join the grouping keys (which changes no
    group) so the aggregate keeps fixed-width buffers and stays a hash
    aggregate.  Everything is one window plus one aggregate per entity, and the
    window's partitioning by entity already satisfies the aggregate.
    """
    ranked = df.withColumn("_rn", rows_from_end(entity, order))
    aggs = [last_non_null(c, order).alias(c) for c in latest]
    for n, cols in offsets.items():
        for src, out in cols.items():
            aggs.append(value_at_row_from_end(src, "_rn", n + 1).alias(out))
    return ranked.groupBy(*entity, *constant).agg(*aggs)


def first_date_where(cond: Column, order: str = "Date") -> Column:
    """Aggregate: the smallest `order` among rows where `cond` holds."""
    return F.min(F.when(cond, F.col(order)))


def first_nulls_last(columns: Sequence[str]) -> Column:
    """Aggregate: the row that comes first by `columns`, each ascending with nulls last, as a struct of them."""
    keys = [k for c in columns for k in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c))]
    return F.min(F.struct(*keys))
