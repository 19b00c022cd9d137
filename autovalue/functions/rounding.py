"""Exact half-to-even rounding and means.

Prices and ratios round half to even.  Spark's ``round`` rounds half up, so
``bround`` is used for single values.  Means are taken from exact decimal sums
and divided with integer arithmetic, so a mean lying exactly on a half cent
rounds the same way whatever the row count is (a plain ``avg`` keeps only a
few extra digits and can round the wrong way).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_even(c: Column | str, scale: int) -> Column:
    """Round a decimal half to even at ``scale`` places."""
    return F.bround(_col(c), scale)


def mean_half_even(total: Column, count: Column, total_scale: int, scale: int = 2,
                   precision: int = 18) -> Column:
    """``total / count`` rounded half to even at ``scale`` places, exactly.

    ``total`` is a decimal with ``total_scale`` places and ``count`` a positive
    integer.  The quotient is formed on unscaled integers, so no digit is lost
    before the rounding decision.
    """
    unscaled = (total * F.lit(10 ** total_scale)).cast("decimal(38,0)")
    if total_scale >= scale:
        denom = count.cast("decimal(38,0)") * F.lit(10 ** (total_scale - scale))
    else:
        unscaled = unscaled * F.lit(10 ** (scale - total_scale))
        denom = count.cast("decimal(38,0)")
    denom = denom.cast("decimal(38,0)")
    magnitude = F.abs(unscaled).cast("decimal(38,0)")
    remainder = F.pmod(magnitude, denom).cast("decimal(38,0)")
    quotient = ((magnitude - remainder) / denom).cast("decimal(38,0)")
    twice = (remainder * F.lit(2)).cast("decimal(38,0)")
    round_up = (twice > denom) | ((twice == denom) & (F.pmod(quotient, F.lit(2)) == 1))
    rounded = quotient + F.when(round_up, F.lit(1)).otherwise(F.lit(0))
    signed = F.when(unscaled < 0, -rounded).otherwise(rounded)
    return (signed.cast("decimal(38,0)") / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")


def strict_mean(c: Column | str, input_scale: int, scale: int = 2, precision: int = 12) -> Column:
    """Aggregate: exact mean rounded half to even; NULL if any input is NULL.

    A missing value makes the whole group's mean missing (``avg`` would skip
    it), because a valuation built from a partial set of scores is wrong.
    """
    value = _col(c)
    rows = F.count(F.lit(1))
    return F.when(
        F.count(value) == rows,
        mean_half_even(F.sum(value), rows, input_scale, scale, precision),
    )


def weighted_strict_mean(c: Column | str, weight: Column | str, input_scale: int,
                         scale: int = 2, precision: int = 12) -> Column:
    """Aggregate: mean of ``c`` where each row stands for ``weight`` copies.

    Equal to :func:`strict_mean` over the rows repeated ``weight`` times, which
    lets a job score each distinct request once and still weigh it by how
    often it was asked for.
    """
    value = _col(c)
    w = _col(weight)
    missing = F.sum(F.when(value.isNull(), w).otherwise(F.lit(0)))
    total = F.sum(value * w)
    return F.when(missing == 0, mean_half_even(total, F.sum(w), input_scale, scale, precision))
