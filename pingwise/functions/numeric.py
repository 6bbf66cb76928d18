"""Rounding that matches half-to-even on the double value, and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, in double arithmetic: rint(x * 10^d) / 10^d."""
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10 ** digits)
    return F.rint(c * scale) / scale


def ratio(numerator, denominator) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, F.nullif(denominator, F.lit(0)))
