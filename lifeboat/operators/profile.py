"""Column profiles, distinct counts and most frequent values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _columns(df: DataFrame, cols: Sequence[str] | None) -> list[str]:
    return list(cols) if cols is not None else list(df.columns)


def summarize(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: rows, non_null, nulls, mean, stddev (sample), min_num, max_num,
    min_text, max_text.

    Numeric columns fill the four numeric statistics as doubles; other columns
    fill min_text and max_text (binary, i.e. code point, order). Everything comes
    from a single aggregation pass, unpivoted afterwards.
    """
    cols = _columns(df, cols)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        x = F.col(c)
        aggs.append(F.count(x).alias(f"_nn{i}"))
        if isinstance(types[c], _NUMERIC):
            d = x.cast("double")
            aggs += [
                F.avg(d).alias(f"_mean{i}"),
                F.stddev_samp(d).alias(f"_sd{i}"),
                F.min(d).alias(f"_min{i}"),
                F.max(d).alias(f"_max{i}"),
            ]
        else:
            s = x.cast("string")
            aggs += [F.min(s).alias(f"_tmin{i}"), F.max(s).alias(f"_tmax{i}")]
    wide = df.agg(*aggs)
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    rows = []
    for i, c in enumerate(cols):
        numeric = isinstance(types[c], _NUMERIC)
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("_rows").alias("rows"),
                F.col(f"_nn{i}").alias("non_null"),
                (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"),
                (F.col(f"_mean{i}") if numeric else null_d).alias("mean"),
                (F.col(f"_sd{i}") if numeric else null_d).alias("stddev"),
                (F.col(f"_min{i}") if numeric else null_d).alias("min_num"),
                (F.col(f"_max{i}") if numeric else null_d).alias("max_num"),
                (null_s if numeric else F.col(f"_tmin{i}")).alias("min_text"),
                (null_s if numeric else F.col(f"_tmax{i}")).alias("max_text"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column with the number of null values, from one aggregation."""
    cols = _columns(df, cols)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*pairs)))


def distinct_counts(
    df: DataFrame, cols: Sequence[str] | None = None, approx: bool = False, rsd: float = 0.01
) -> DataFrame:
    """One row per column with its number of distinct non-null values.

    Exact counts use one distinct aggregation per column (Spark expands the rows
    once and de-duplicates map-side). ``approx=True`` uses one mergeable
    HyperLogLog sketch per column (DataSketches, ``2^k`` buckets with relative
    standard error about ``1.04 / sqrt(2^k)`` <= ``rsd``): a single pass, a few
    kilobytes of state per column and task, no shuffle of values. Values other than
    integers are sketched through a 64-bit hash (``-0.0`` folded into ``0.0``).
    """
    cols = _columns(df, cols)
    if approx:
        lg_k = max(4, math.ceil(math.log2((1.04 / rsd) ** 2)))
        if lg_k > 21:
            raise ValueError(f"rsd {rsd} is below what a sketch can reach, about 0.0007")
        types = {f.name: f.dataType for f in df.schema.fields}
        aggs = [
            F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_key(F.col(c), types[c]), lg_k)).alias(f"_d{i}")
            for i, c in enumerate(cols)
        ]
    else:
        aggs = [F.count_distinct(F.col(c)).alias(f"_d{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    pairs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("long").alias("distinct_values"))
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*pairs)))


def _sketch_key(col, dtype):
    """An integer that is equal when values are. Strings are hashed, since the sketch leaves out empty ones."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return col
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(col.isNotNull(), F.xxhash64(col.cast("double") + F.lit(0.0)))
    return F.when(col.isNotNull(), F.xxhash64(col))


def value_counts(df: DataFrame, cols: Sequence[str], count_name: str = "count") -> DataFrame:
    """Rows per distinct combination of ``cols`` (null is its own value)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))


def most_frequent(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """One row: the non-null value of ``col`` held by most rows and that count.

    A tie goes to the smallest value. With no non-null value the row holds null
    and 0. The counts are a partial aggregation; the pick is a single max over
    the (few) distinct values, so no sort or limit is needed.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    best = counts.agg(F.min(F.struct((-F.col("_c")).alias("neg"), F.col(col).alias("v"))).alias("_b"))
    return best.select(
        F.col("_b.v").alias(col),
        F.coalesce(-F.col("_b.neg"), F.lit(0)).cast("long").alias(count_name),
    )
