"""Rounding that matches NumPy: ``rint`` rounds exact halves to the even neighbour."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int = 2) -> Column:
    """``rint(x * 10**digits) / 10**digits``; keeps null and NaN as they are."""
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def percent(part: Column, whole: Column) -> Column:
    """100 × part ÷ whole in double precision; null when ``whole`` is zero or null."""
    return F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double"))
