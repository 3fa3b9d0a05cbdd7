"""Rates that turn a zero or missing divisor into NULL (or, on request, ±inf and NaN) instead of an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def divide(numerator: Column, denominator: Column, zero_divisor: str = "null") -> Column:
    """numerator / denominator as doubles.

    A zero divisor gives NULL, or with zero_divisor="inf" the floating-point
    result: +inf or -inf by the numerator's sign, NaN for 0/0.  A NULL on
    either side gives NULL.
    """
    num, den = numerator.cast("double"), denominator.cast("double")
    if zero_divisor == "null":
        return F.try_divide(num, den)
    at_zero = (
        F.when(num > 0, F.lit(float("inf"))).when(num < 0, F.lit(float("-inf")))
        .when(num.isNotNull(), F.lit(float("nan")))
    )
    return F.when(den == 0, at_zero).otherwise(num / den)


def per_scaled(numerator: Column, denominator: Column, scale: float, zero_divisor: str = "null") -> Column:
    """numerator / (denominator / scale): cases per 100,000 people, deaths per 100 cases, ..."""
    return divide(numerator, denominator.cast("double") / F.lit(float(scale)), zero_divisor)


def percent_of(numerator: Column, denominator: Column, zero_divisor: str = "null") -> Column:
    """numerator / denominator * 100, dividing first."""
    return divide(numerator, denominator, zero_divisor) * F.lit(100.0)


def hundred_times(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator, multiplying first."""
    return F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double"))


def sum0(c: str | Column, zero_when_empty: bool = True) -> Column:
    """Sum of the non-null values, 0 when there are none (NULL if zero_when_empty is False)."""
    col = F.col(c) if isinstance(c, str) else c
    total = F.sum(col)
    return (F.coalesce(total, F.lit(0)) if zero_when_empty else total).cast("bigint")
