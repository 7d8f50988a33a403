"""Null-aware arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clip(col: Column | str, lo: float | Column, hi: float | Column) -> Column:
    """Clip to ``[lo, hi]`` keeping NULL as NULL (``least``/``greatest`` would not)."""
    c = _c(col)
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return F.when(c < lo_c, lo_c).when(c > hi_c, hi_c).otherwise(c)


def ratio_or(num: Column | str, den: Column | str, default: float | None) -> Column:
    """``num / den`` as a double, or ``default`` when the denominator is 0 or NULL."""
    q = F.try_divide(_c(num).cast("double"), _c(den).cast("double"))
    if default is None:
        return q
    return F.coalesce(q, F.lit(float(default)))


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0."""
    return ratio_or(num, den, 0.0)


def round_half_even(col: Column | str, digits: int = 0) -> Column:
    """Round a double half to even at ``digits`` decimals, scaling by a power of ten
    first, so ``1.015`` (stored as 1.01499...) rounds to 1.01 as binary doubles do."""
    c = _c(col).cast("double")
    if digits == 0:
        return F.rint(c)
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)
