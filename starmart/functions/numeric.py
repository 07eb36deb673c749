"""Ratios and rounding. Every division is NULL-safe: a zero or NULL divisor gives NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """An amount widened to DOUBLE for summing."""
    return _col(c).cast("double")


def round2(c: Column) -> Column:
    """Round half up to two decimals."""
    return F.round(c, 2)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as DOUBLE, NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(num: str | Column, den: str | Column) -> Column:
    """round(100 * num / den, 2), NULL when den is 0 or NULL."""
    return round2(F.try_divide(F.lit(100.0) * _col(num).cast("double"), _col(den).cast("double")))


def growth_pct(current: str | Column, previous: str | Column) -> Column:
    """round(100 * (current - previous) / previous, 2), NULL when previous is 0 or NULL."""
    cur, prev = _col(current).cast("double"), _col(previous).cast("double")
    return round2(F.try_divide(F.lit(100.0) * (cur - prev), prev))
