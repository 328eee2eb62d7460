"""Exact arithmetic helpers.

Reports round ratios half away from zero. Rounding a floating-point quotient can round the wrong
way (1.005 is stored just below 1.005), so ratios are rounded from their integer numerator and
denominator instead: ``round(n / d, s) = sign(n) * floor((2 |n| 10^s + d) / (2 d)) / 10^s``
for ``d > 0``. The result is then the double nearest to the exactly rounded decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _whole(c: Column | int) -> Column:
    col = c if isinstance(c, Column) else F.lit(c)
    return col.cast("decimal(38,0)")


def _floor_div_nonneg(n: Column, d: Column) -> Column:
    """floor(n / d) for whole numbers n >= 0, d > 0, without a rounded intermediate."""
    return ((n - n % d) / d).cast("decimal(38,0)")


def round_ratio(num: Column, den: Column | int, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    Both operands must hold whole numbers (scale decimal inputs to integers first). A zero,
    negative or NULL denominator gives NULL.
    """
    n = _whole(num)
    d = _whole(den)
    two_d = d * F.lit(2)
    q = F.abs(n) * F.lit(2 * 10**places) + d
    magnitude = F.when(d > 0, _floor_div_nonneg(q, two_d))
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return signed.cast("double") / F.lit(float(10**places))


def trunc_div(num: Column, den: Column) -> Column:
    """Integer quotient truncated toward zero (so -7 over 2 gives -3); NULL for a zero divisor."""
    return F.when(den != 0, F.call_function("div", num, den))


def share_pct(part: Column, whole: Column) -> Column:
    """100 x part / whole as an unrounded double."""
    return F.lit(100.0) * part.cast("double") / whole.cast("double")
