"""Bands, equal-width buckets and flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_edges(col: str | Column, edges: Sequence, default=None) -> Column:
    """Right-closed bands numbered from 1: ``x <= e1`` is 1, ``e1 < x <= e2`` is 2, ...,
    ``x > e_last`` is ``len(edges) + 1``. Null (or an edge that is null) gives ``default``.

    ``edges`` may be numbers or columns (fitted cut points); they must be ascending.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for i, edge in enumerate(edges, start=1):
        e = edge if isinstance(edge, Column) else F.lit(edge)
        expr = F.when(c <= e, F.lit(i)) if expr is None else expr.when(c <= e, F.lit(i))
    last = edges[-1] if isinstance(edges[-1], Column) else F.lit(edges[-1])
    expr = expr.when(c > last, F.lit(len(edges) + 1))
    if default is not None:
        expr = expr.otherwise(F.lit(default))
    return expr.cast("int")


def in_buckets(col: str | Column, lo: float, hi: float, n: int) -> Column:
    """Equal-width bucket 1..n of ``[lo, hi)``, left-closed; null outside the range or for null/NaN."""
    c = F.col(col) if isinstance(col, str) else col
    b = F.width_bucket(c, F.lit(float(lo)), F.lit(float(hi)), F.lit(n))
    return F.when((b >= 1) & (b <= n), b)


def bucket_upper_edge(bucket: str | Column, lo: float, hi: float, n: int) -> Column:
    """Upper edge ``lo + bucket * (hi - lo) / n`` of an equal-width bucket, as a double."""
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    return F.lit(float(lo)) + b * F.lit((float(hi) - float(lo)) / n)


def zero_sum_flag(cols: Sequence[str]) -> Column:
    """1 when the columns sum to zero, 0 when the sum is positive, null otherwise (null input too)."""
    total = None
    for c in cols:
        total = F.col(c) if total is None else total + F.col(c)
    return F.when(total == 0, F.lit(1)).when(total > 0, F.lit(0)).cast("int")
