"""Predicates over attribute tuples, the natural keys of the dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_present(cols: Sequence[str], df: DataFrame | None = None) -> Column:
    """True when no column of the tuple is NULL."""
    ref = (lambda c: df[c]) if df is not None else F.col
    return reduce(lambda a, b: a & b, [ref(c).isNotNull() for c in cols])


def any_null(cols: Sequence[str], df: DataFrame | None = None) -> Column:
    """True when some column of the tuple is NULL."""
    return ~all_present(cols, df)


def null_safe_match(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Join condition equating two tuples column by column, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])
