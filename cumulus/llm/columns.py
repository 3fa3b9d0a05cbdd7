"""Column helpers shared by the operators that run wholly as DataFrame expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are separated by ASCII white space.
WHITE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, computing `value` once however often the body refers to it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE), "")


def total(numbers: Column, zero: Column) -> Column:
    """The sum of an array; `zero` gives the type."""
    return F.aggregate(numbers, zero, lambda a, x: a + x)
