"""Aggregate and binning expressions shared by the profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean2(c: Column | str, digits: int = 2) -> Column:
    """Mean of the non-null values, rounded half away from zero."""
    return F.round(F.avg(c), digits)


def pct_true(flag: Column | str, digits: int = 2) -> Column:
    """100 times the share of true among non-null values of a boolean column."""
    col = F.col(f"`{flag}`") if isinstance(flag, str) else flag
    # One division of whole numbers: a rounded mean times 100 would miss exact halves.
    return F.round(F.try_divide(F.sum(col.cast("int")) * 100.0, F.count(col)), digits)


def label_order(c: Column, labels: Sequence[str], other: int = 99) -> Column:
    """1-based position of a label in an explicit order, ``other`` for unknown values."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), c).cast("int")
    return F.when(pos > 0, pos).otherwise(F.lit(other))
