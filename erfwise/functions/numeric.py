"""Exact rounding of means and percentages, done with integer arithmetic.

A mean or a percentage rounded half away from zero can be off by one unit when
it is computed in floating point (or in a decimal already rounded to a few
places) and lands next to a half.  These helpers keep sums and counts as
``decimal(38,0)`` and divide exactly, so the result does not depend on the
number of rows, their order or the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WIDE_INT = DecimalType(38, 0)


def exact_sum(col: str | Column) -> Column:
    """Sum of an integer column without overflow: a ``decimal(38,0)`` aggregate."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(WIDE_INT))


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative decimals, returned as ``decimal(38,0)``."""
    return ((a - F.pmod(a, b)) / b).cast(WIDE_INT)


def rounded_mean(total: Column, count: Column) -> Column:
    """``total / count`` rounded half away from zero to an integer, as a double.

    ``total`` is an exact integer sum (see :func:`exact_sum`); null when count is 0.
    """
    t = total.cast(WIDE_INT)
    n = count.cast(WIDE_INT)
    magnitude = _floor_div(F.abs(t) * 2 + n, n * 2)
    signed = F.when(t < 0, -magnitude).otherwise(magnitude)
    return F.when(n > 0, signed.cast("double"))


def exact_percent(part: Column, whole: Column, scale: int, precision: int = 38) -> Column:
    """``part * 100 / whole`` rounded half away from zero to ``scale`` places.

    Both inputs are non-negative counts.  The result is ``decimal(precision, scale)``
    and null when ``whole`` is 0.
    """
    p = part.cast(WIDE_INT)
    w = whole.cast(WIDE_INT)
    factor = F.lit(2 * 10 ** (scale + 2)).cast(WIDE_INT)
    units = _floor_div(p * factor + w, w * 2)
    value = (units / F.lit(10 ** scale).cast(WIDE_INT)).cast(DecimalType(precision, scale))
    return F.when(w > 0, value)


def ratio_percent(part: Column, whole: Column) -> Column:
    """Unrounded ``part * 100 / whole`` as a double; null when ``whole`` is 0."""
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))
