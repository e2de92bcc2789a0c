"""Exact and approximate quantiles, optionally per group.

Exact quantiles use the interpolated definition: with the ``n`` non-null values
sorted, the ``p`` quantile is the value at position ``1 + p (n - 1)``, linear
between the two neighbours when the position is fractional.

The neighbours are found with histograms that get finer where they need to. The
first one counts the values of every group in coarse ranges and shows which
range holds each wanted position. Only these ranges are counted again, in finer
ranges, until a range is a single value. No task ever sorts the values, so a
column whose values crowd together, such as timestamps of one month, costs no
more than one whose values are spread out. Repeated values are counted once, in
a table of distinct values that all histograms share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bits of a value's 64-bit place that each histogram leaves out. A range of one
# histogram has at most 2^22 ranges in the next.
RANGE_BITS = (44, 22, 0)


def exact_quantiles(
    df: DataFrame,
    col: str,
    probs: Sequence[float],
    keys: Sequence[str] = (),
    names: Sequence[str] | None = None,
    count_name: str = "n",
) -> DataFrame:
    """One row per group of ``keys`` (every group present in ``df``, null keys included)
    with ``count_name`` = number of non-null values and one double column per
    probability (``names``, default ``q0, q1, ...``); null when the group has no values.

    Values are ordered as Spark orders them: NaN comes after infinity.
    """
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    group = [f"_k{i}" for i in range(len(keys))]
    counted = df.groupBy(*[F.col(k).alias(g) for k, g in zip(keys, group)], F.col(col).cast("double").alias("_value")).agg(
        F.count(col).alias("_c")
    )
    values = counted.withColumn("_place", _place(F.col("_value")))
    positions = [F.lit(1.0) + F.lit(float(p)) * (F.col("_n") - 1) for p in probs]

    found = _histogram(values, group, RANGE_BITS[0])
    found = found.withColumn("_n", F.sum("_c").over(Window.partitionBy(*group)))
    ranks = [F.struct(F.lit(i).alias("id"), rank.cast("long").alias("rank"))
             for i, rank in enumerate(r for p in positions for r in (F.floor(p), F.ceil(p)))]
    found = _holding(found.withColumn("_wanted", F.array(*ranks)), group)
    for coarse, fine in zip(RANGE_BITS, RANGE_BITS[1:]):
        same = F.shiftright("_place", coarse).eqNullSafe(F.col("_range"))
        for g in group:
            same = same & F.col(g).eqNullSafe(F.col(f"{g}_of_range"))
        ranges = found.select(*[F.col(g).alias(f"{g}_of_range") for g in group], "_range", "_n", "_wanted")
        # Without keys there are at most two ranges for each probability, and one for nulls.
        inside = values.join(ranges if group else F.broadcast(ranges), same).drop("_range")
        within = [*group, "_n", "_wanted"]
        found = _holding(_histogram(inside, within, fine), within)

    at = lambda i: F.max(F.when(F.exists("_wanted", lambda w: w["id"] == i), F.col("_value")))
    ends = [at(i).alias(f"_at{i}") for i in range(2 * len(names))]
    grouped = found.groupBy(*group).agg(F.coalesce(F.max("_n"), F.lit(0)).cast("long").alias("_n"), *ends)
    outs = [F.col(g).alias(k) for k, g in zip(keys, group)] + [F.col("_n").alias(count_name)]
    for i, (name, position) in enumerate(zip(names, positions)):
        low, high, part = F.col(f"_at{2 * i}"), F.col(f"_at{2 * i + 1}"), position - F.floor(position)
        outs.append(F.when(part == 0, low).otherwise(low + part * (high - low)).alias(name))
    return grouped.select(*outs)


def _place(value: Column) -> Column:
    """A long that orders doubles as their values do and differs for different values.

    It is the number of doubles between zero and the value, from its exponent and fraction.
    """
    size = F.when(F.isnan(value) | (F.abs(value) == float("inf")), 0.0).otherwise(F.abs(value))
    power = lambda e: F.pow(F.lit(2.0), e)
    # A logarithm can be off by one close to powers of two.
    guess = F.coalesce(F.floor(F.log2(size)), F.lit(-1022))
    exponent = guess + F.when(size < power(guess), -1).when(size >= power(guess + 1), 1).otherwise(0)
    exponent = F.greatest(exponent, F.lit(-1022))
    one = F.lit(2**52)
    finite = (exponent + 1022) * one + (size / power(exponent) * one).cast("long")
    distance = F.when(F.isnan(value), 2047 * 2**52 + 1).when(F.abs(value) == float("inf"), 2047 * 2**52).otherwise(finite)
    return F.when(value < 0, -distance).when(value.isNotNull(), distance)


def _histogram(values: DataFrame, within: list[str], bits: int) -> DataFrame:
    """Number of values in each range of 2^``bits`` places; nulls have a range of their own."""
    return values.groupBy(*within, F.shiftright("_place", bits).alias("_range")).agg(
        F.sum("_c").alias("_c"), F.max("_value").alias("_value")
    )


def _holding(ranges: DataFrame, within: list[str]) -> DataFrame:
    """The ranges that hold wanted ranks, which then count from the range's start, and those of nulls."""
    upto = Window.partitionBy(*within).orderBy(F.col("_range").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    before = F.col("_upto") - F.col("_c")
    here = F.filter("_wanted", lambda w: (w["rank"] > before) & (w["rank"] <= F.col("_upto")))
    moved = F.transform(here, lambda w: F.struct(w["id"].alias("id"), (w["rank"] - before).alias("rank")))
    return (
        ranges.withColumn("_upto", F.sum("_c").over(upto)).withColumn("_wanted", moved)
        .where((F.size("_wanted") > 0) | F.col("_range").isNull())
    )


def approx_quantiles(
    df: DataFrame,
    col: str,
    probs: Sequence[float],
    keys: Sequence[str] = (),
    names: Sequence[str] | None = None,
    count_name: str = "n",
    accuracy: int = 10_000,
) -> DataFrame:
    """Like :func:`exact_quantiles` but with a mergeable sketch (``percentile_approx``).

    Each result is one of the values, with rank error at most ``n / accuracy``;
    one pass, constant memory per group, no sort.
    """
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    keys = list(keys)
    sketch = F.percentile_approx(F.col(col).cast("double"), [float(p) for p in probs], accuracy)
    aggs = [F.count(col).alias(count_name), sketch.alias("_qs")]
    grouped = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    outs = [F.col(k) for k in keys] + [F.col(count_name)]
    for i, name in enumerate(names):
        outs.append(F.when(F.col(count_name) > 0, F.col("_qs")[i]).alias(name))
    return grouped.select(*outs)
