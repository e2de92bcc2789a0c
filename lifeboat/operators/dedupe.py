"""Removing repeated rows when rows that share a key are full copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``, for tables where rows sharing a key are identical copies.

    ``dropDuplicates`` keeps the first value of every other column, and
    ``first`` over strings forces a sort-based aggregation of the whole input.
    Because copies agree on every column, grouping by the key and all
    non-floating columns gives the same rows with a hash aggregation, which
    also collapses copies map-side before the shuffle (a key repeated in a
    third of all rows crosses the network once per map task). Floating
    columns ride along as ``first`` so their values (``-0.0``, ``NaN``) are
    kept exactly rather than normalised as grouping keys would be.

    Project the needed columns (with the key) before calling: grouping keys
    cannot be pruned afterwards.
    """
    floating = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    keys = [key] + [c for c in df.columns if c != key and c not in floating]
    if not floating:
        return df.distinct()
    return df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in floating]).select(*df.columns)
