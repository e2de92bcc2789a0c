"""Row numbers within groups, without gathering a large group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 1024


def ranked(df: DataFrame, keys: list[str], order: list[str], out: str = "rank") -> DataFrame:
    """Add ``out``: each row's 0-based place in its group, a pseudo-random order fixed by ``order``.

    A group is cut into slices by a hash of the ``order`` columns. Slices are numbered on their
    own and shifted by the sizes of the group's earlier slices, so a group with a third of all
    rows still spreads over many tasks. Rows that tie in ``order`` get neighbouring places.
    ``df`` is read twice and should be a stored table.
    """
    sliced = df.withColumn("_mark", F.xxhash64(*order)).withColumn("_slice", F.pmod("_mark", F.lit(SLICES)))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy(*keys, "_slice").agg(F.count("*").alias("_rows"))
        .select(*keys, "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    offsets = offsets.select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_slice").alias("_slice_of"), "_offset")
    inside = Window.partitionBy(*keys, "_slice").orderBy("_mark", *order)
    same = F.col("_slice") == F.col("_slice_of")
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_key_{key}"))
    return (
        sliced.withColumn("_place", F.row_number().over(inside) - 1)
        .join(offsets, same)
        .withColumn(out, F.col("_offset") + F.col("_place"))
        .drop("_mark", "_slice", "_slice_of", "_offset", "_place", *[f"_key_{k}" for k in keys])
    )
