"""Rounding and ranking expressions whose results must be exact.

Spark's ``round`` and ``bround`` work on the decimal text of a double and so
disagree with the usual multiply-round-divide rule on many ratios; these
helpers state the rules used by the league tables and reports.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def round2(x: Column) -> Column:
    """Two-place rounding: ``x * 100`` rounded half to even, divided by 100.

    The multiplication happens in double precision first, as in the usual
    array-library rule. Adding 0.0 turns a negative zero into zero.
    """
    return F.rint(x * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def round1_exact(x: Column) -> Column:
    """One-place rounding of the stored binary value, exact halves to even.

    ``x * 10`` is split exactly into a rounded product and its error (the
    product is ``x * 8 + x * 2``, both exact, joined with an error-free sum).
    Only when the rounded product is a half-integer can the error decide the
    direction; otherwise ``rint`` of the rounded product is already right.
    So 0.15 gives 0.1 (stored just below 0.15), 2.45 gives 2.5 and 0.25 gives 0.2.
    """
    a = x * F.lit(8.0)
    b = x * F.lit(2.0)
    p = a + b
    bv = p - a
    err = (a - (p - bv)) + (b - bv)
    fl = F.floor(p).cast("double")
    half = (p - fl) == F.lit(0.5)
    r = (
        F.when(half & (err > 0), fl + F.lit(1.0))
        .when(half & (err < 0), fl)
        .otherwise(F.rint(p))
    )
    return r / F.lit(10.0) + F.lit(0.0)


def truncated_average_rank(window: WindowSpec) -> Column:
    """Average of the tied 1-based positions, truncated to an integer.

    ``window`` must be ordered by the ranked value alone, with its default
    range frame: then ``rank()`` is the first tied position and ``count(*)``
    over the frame is the last, so the truncated average is their sum div 2.
    Values 9, 7, 7, 7, 5, 5, 1 ranked descending give 1, 3, 3, 3, 5, 5, 7.
    """
    first = F.rank().over(window)
    last = F.count(F.lit(1)).over(window)
    return ((first + last) / 2).cast("int")


def metric_window(partition: list[str], metric: str, descending: bool) -> WindowSpec:
    """Window over one metric within ``partition``, for ``truncated_average_rank``."""
    order = F.col(metric).desc_nulls_last() if descending else F.col(metric).asc_nulls_first()
    return Window.partitionBy(*partition).orderBy(order)
