"""Lookup joins whose broadcast is guarded by a bounded row count.

A side is broadcast only after counting at most `max_rows + 1` of its rows (or of
a table known to bound it); beyond that the join stays a shuffle join, where
adaptive execution still splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOOKUP_MAX_ROWS = 1_000_000
FILE_TABLE_MAX_ROWS = 500_000


def fits_in_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when `df` has at most `max_rows` rows; reads no more than max_rows + 1.

    The answer is remembered on the DataFrame object, so a plan that joins the
    same side several times counts it once.
    """
    seen = df.__dict__.setdefault("_row_bound_checks", {})
    if max_rows not in seen:
        seen[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return seen[max_rows]


def small_side(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS, bounded_by: DataFrame | None = None) -> DataFrame:
    """`df` with a broadcast hint when it (or `bounded_by`, which has at least as many rows) is small."""
    probe = df if bounded_by is None else bounded_by
    return F.broadcast(df) if fits_in_broadcast(probe, max_rows) else df
