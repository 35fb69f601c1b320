"""Null-safe ratios and exact-input statistics.

Money is summed as decimals so totals do not depend on the order rows are
added in. Ratios are computed in double from those exact totals, with a
NULL result wherever the divisor is zero or missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(c: Column) -> Column:
    return c.cast("double")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` in double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(as_double(num), as_double(den))


def percentage(num: Column, den: Column) -> Column:
    """``100 * num / den`` in double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * as_double(num), as_double(den))


def mean_of(total: Column, count: Column) -> Column:
    """Mean from an exact total and a count of non-NULL values."""
    return F.when(count > 0, as_double(total) / as_double(count))


def sample_stddev(n: Column, s1: Column, s2: Column) -> Column:
    """Sample standard deviation from the count, sum and sum of squares.

    ``s1`` and ``s2`` are exact decimal sums, so ``n * s2 - s1 * s1`` is
    exact and a constant series gives exactly 0. NULL with fewer than two
    values.
    """
    numerator = n.cast("decimal(20,0)") * s2 - s1 * s1
    return F.when(n >= 2, F.sqrt(F.greatest(as_double(numerator), F.lit(0.0))
                                 / (as_double(n) * as_double(n - 1))))
