"""Exact ratios rounded half away from zero.

Reports round means and percentages to 2 or 4 places. Rounding a double is not
exact (1.005 is stored below 1.005), and Spark's decimal division rounds once at
its own result scale before ``round`` rounds again. Both can flip the last digit.
``rounded_ratio`` instead works on integers: for integral ``a`` and ``b``,

    round(a / b, k) = sign(a * b) * ((2 * |a| * 10^k + |b|) div (2 * |b|)) / 10^k

which is exact. Decimal inputs are first scaled to integers by their scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _integral(col: Column, scale: int) -> Column:
    scaled = col * F.lit(10**scale).cast(_WIDE) if scale else col
    return scaled.cast(_WIDE)


def rounded_ratio(
    num: Column,
    den: Column,
    places: int,
    num_scale: int = 0,
    den_scale: int = 0,
) -> Column:
    """``num / den`` rounded to ``places`` half away from zero, as DOUBLE.

    ``num_scale`` and ``den_scale`` are the decimal scales of the inputs (0 for
    integers), so that both become whole numbers. NULL when either input is NULL
    or the denominator is zero.
    """
    a = _integral(num, num_scale)
    b = _integral(den, den_scale)
    # Bring both to the same unit: a / 10^ns over b / 10^ds.
    if den_scale:
        a = (a * F.lit(10**den_scale).cast(_WIDE)).cast(_WIDE)
    if num_scale:
        b = (b * F.lit(10**num_scale).cast(_WIDE)).cast(_WIDE)
    two = F.lit(2).cast(_WIDE)
    step = F.lit(10**places).cast(_WIDE)
    numerator = (two * F.abs(a) * step + F.abs(b)).cast(_WIDE)
    quotient = F.call_function("div", numerator, (two * F.abs(b)).cast(_WIDE))
    signed = F.when((a < 0) != (b < 0), -quotient).otherwise(quotient)
    value = signed.cast("double") / F.lit(float(10**places))
    return F.when(b != 0, value)


def rounded_decimal(value: Column, places: int) -> Column:
    """Round a DECIMAL half away from zero (exact) and return DOUBLE."""
    return F.round(value, places).cast("double")


def exact_mean(col: Column, places: int, scale: int = 0) -> Column:
    """Aggregate: mean of the non-NULL values, exactly rounded; NULL over no values."""
    return rounded_ratio(F.sum(col), F.count(col), places, num_scale=scale)


def percentage(part: Column, whole: Column, places: int = 2) -> Column:
    """``100 * part / whole`` exactly rounded; NULL when ``whole`` is 0 or NULL."""
    return rounded_ratio(part * F.lit(100), whole, places)
