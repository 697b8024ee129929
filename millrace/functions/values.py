"""Column predicates, comparisons and statistical aggregates."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    covar_samp,
    explode,
    lit,
    pmod,
    stddev_samp,
    try_divide,
    when,
)


def prevent_inlining(value: Column) -> Column:
    """Prevent an expensive expression from being inlined into downstream filters and joins.

    Catalyst substitutes projected expressions into filter and join conditions. A generator acts as
    an optimization barrier, and this one yields exactly one row per input row.
    """
    return explode(array(value))


def is_finite(value: Column | str) -> Column:
    """Check whether a number is neither NaN nor infinite; return null for null input."""
    # Spark sorts NaN above infinity.
    return F.abs(value) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    column = col(value) if isinstance(value, str) else value
    return when(is_finite(column), column)


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact floor division, including for negative and very large integers."""
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to [low, high], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def nearly_equal(left: Column, right: Column, tolerance: float) -> Column:
    """Check whether two numbers are equal within ``tolerance``, both null or both NaN."""
    return left.eqNullSafe(right) | coalesce(
        F.abs(left - right) <= tolerance, lit(False)
    )


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def any_null(columns: Iterable[str]) -> Column:
    return any_of(col(name).isNull() for name in columns)


def sample_sd(name: str) -> Column:
    """Compute the sample standard deviation: null for one value, exactly 0 for identical values.

    Merging partial aggregates can produce a tiny floating-point error instead of 0, which would
    be mistaken for real variation when used as a divisor.
    """
    return when(F.min(name) < F.max(name), stddev_samp(name)).when(count(name) > 1, 0.0)


def correlation(left: str, right: str) -> Column:
    """Compute the Pearson correlation of two non-null columns; null if either is constant."""
    return clamp(
        try_divide(covar_samp(left, right), sample_sd(left) * sample_sd(right)), -1, 1
    )
