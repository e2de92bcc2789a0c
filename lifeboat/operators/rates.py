"""Outcome rates by segment, cohort and histogram bucket.

A rate is the mean of an integer 0/1 target, rounded to two decimals with
halves rounded up (:mod:`lifeboat.functions.rates`). All operators are one
partial-plus-final aggregation, so a hot segment is reduced map-side before any
shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeboat.functions.bins import bucket_upper_edge, in_buckets
from lifeboat.functions.rates import half_up_mean


def rate_by(
    df: DataFrame,
    target: str,
    keys: Sequence[str],
    not_null: Sequence[str] = (),
    rate_name: str = "SurvivalRate",
    count_name: str | None = None,
    scale: int = 2,
) -> DataFrame:
    """Rate of ``target`` per distinct combination of ``keys`` (a null key is its own group).

    Rows with a null in any ``not_null`` column are left out first. With
    ``count_name``, the number of rows of the group is added.
    """
    for c in not_null:
        df = df.where(F.col(c).isNotNull())
    aggs = []
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    aggs.append(half_up_mean(target, scale).alias(rate_name))
    return df.groupBy(*keys).agg(*aggs)


def overall_rate(df: DataFrame, target: str, positive=1, rate_name: str = "SurvivalRate", scale: int = 2) -> DataFrame:
    """One row: rows with a non-null target, those equal to ``positive``, and the rate."""
    t = F.col(target)
    return df.agg(
        F.count(t).alias("passengers"),
        F.count_if(t == F.lit(positive)).alias("survivors"),
        half_up_mean(target, scale).alias(rate_name),
    )


def rate_histogram(
    df: DataFrame,
    col: str,
    target: str,
    lo: float,
    hi: float,
    n: int,
    dense: bool = True,
    rate_name: str = "SurvivalRate",
    count_name: str = "passengers",
    scale: int = 2,
) -> DataFrame:
    """Rate and row count per equal-width bucket of ``[lo, hi)``.

    Columns: ``bucket`` (1..n), ``value`` (the bucket's upper edge, double),
    the rate and the count. Nulls and values outside the range are dropped.
    ``dense=True`` lists all ``n`` buckets, an empty one with rate 0 and count 0,
    by joining the (n-row) bucket spine; otherwise only non-empty buckets appear.
    """
    b = in_buckets(col, lo, hi, n)
    hist = (
        df.select(b.cast("long").alias("bucket"), F.col(target))
        .where(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias(count_name), half_up_mean(target, scale).alias(rate_name))
    )
    if dense:
        spine = df.sparkSession.range(1, n + 1).withColumnRenamed("id", "bucket")
        hist = F.broadcast(spine).join(hist, "bucket", "left").select(
            "bucket",
            F.coalesce(F.col(rate_name), F.lit(0).cast(f"decimal(36,{scale})")).alias(rate_name),
            F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
        )
    return hist.select(
        "bucket", bucket_upper_edge("bucket", lo, hi, n).alias("value"), rate_name, count_name
    )


def cohort_rates(
    df: DataFrame, target: str, cohorts: Mapping[str, Column], scale: int = 2
) -> DataFrame:
    """One row with the rate of ``target`` inside each named cohort (a boolean condition).

    A row outside every cohort, or whose condition is null, counts nowhere; an
    empty cohort gives null. All cohorts share a single aggregation.
    """
    aggs = [half_up_mean(F.when(cond, F.col(target)), scale).alias(name) for name, cond in cohorts.items()]
    return df.agg(*aggs)
