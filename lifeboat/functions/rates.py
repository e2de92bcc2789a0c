"""Rates rounded to a fixed number of decimals, halves away from zero.

``avg(x).cast("decimal(36,2)")`` rounds the binary double, which can land on
either side of an exact half. For integer targets we instead round the exact
ratio with integer arithmetic: ``round_half_up(t / n * m) = floor((2 m |t| + n) / (2 n))``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_ratio(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` rounded to ``scale`` decimals as ``decimal(36, scale)``.

    ``total`` must be integral (a sum of integer labels). Null when ``count`` is 0
    or null.
    """
    m = 10**scale
    t = total.cast("long")
    n = count.cast("long")
    num = F.abs(t) * (2 * m) + n
    den = n * 2
    q = ((num - F.pmod(num, den)) / den).cast("long")
    signed = F.when(t < 0, -q).otherwise(q)
    value = (signed.cast("decimal(38,0)") / F.lit(m).cast("decimal(38,0)")).cast(f"decimal(36,{scale})")
    return F.when(n > 0, value)


def half_up_mean(col: str | Column, scale: int = 2) -> Column:
    """Aggregate: mean of an integer column, nulls ignored, rounded half up (see module doc)."""
    c = F.col(col) if isinstance(col, str) else col
    return half_up_ratio(F.sum(c), F.count(c), scale)
