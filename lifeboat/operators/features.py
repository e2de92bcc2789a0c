"""Fitted-statistic feature operators: group medians, modes and quantile levels.

Statistics are fitted once on a ``fit_on`` frame (by default the frame being
transformed) and applied to any frame with a left join on the group's keys. Spark
broadcasts the fitted table when it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeboat.functions.bins import bin_edges
from lifeboat.operators.profile import most_frequent
from lifeboat.operators.quantiles import exact_quantiles


def attach_group_value(
    df: DataFrame, fitted: DataFrame, keys: Sequence[str], value: str, out: str, df_keys: Sequence[Column] | None = None
) -> DataFrame:
    """Add column ``out`` = ``fitted.value`` of the row whose ``keys`` equal the row's keys.

    ``df_keys`` are the expressions on ``df`` to match (default: the same column
    names). Rows whose key has no fitted row, or a null key, get null.
    """
    df_keys = [F.col(k) for k in keys] if df_keys is None else df_keys
    renamed = fitted.select(*[F.col(k).alias(f"_fk{i}") for i, k in enumerate(keys)], F.col(value).alias(out))
    matches = [c == F.col(f"_fk{i}") for i, c in enumerate(df_keys)]
    return df.join(renamed, matches, "left").drop(*renamed.columns[:-1])


def fit_group_median(
    fit_on: DataFrame, col: str, keys: Sequence[str] = (), truncate: bool = False, out: str = "median"
) -> DataFrame:
    """Exact interpolated median of ``col`` per group; truncated toward zero when asked."""
    med = exact_quantiles(fit_on, col, [0.5], keys, names=[out], count_name="_n").drop("_n")
    if truncate:
        med = med.withColumn(out, F.col(out).cast("long").cast("double"))
    return med


def impute_median(
    df: DataFrame,
    col: str,
    by: Sequence[str] = (),
    truncate: bool = False,
    fit_on: DataFrame | None = None,
    flag: str | None = None,
) -> DataFrame:
    """Fill null ``col`` with the median of its group of ``by`` (or the overall median).

    With ``flag``, a boolean column says which rows were filled.
    """
    fit_on = df if fit_on is None else fit_on
    by = list(by)
    if by:
        fitted = fit_group_median(fit_on, col, by, truncate, out="_median")
        df = attach_group_value(df, fitted, by, "_median", "_fill")
    else:
        row = fit_group_median(fit_on, col, (), truncate, out="_median").first()
        df = df.withColumn("_fill", F.lit(row["_median"] if row else None).cast("double"))
    if flag:
        df = df.withColumn(flag, F.col(col).isNull() & F.col("_fill").isNotNull())
    return df.withColumn(col, F.coalesce(F.col(col), F.col("_fill"))).drop("_fill")


def impute_mode(df: DataFrame, col: str, fit_on: DataFrame | None = None) -> DataFrame:
    """Fill null ``col`` with the most frequent non-null value of ``fit_on`` (ties: smallest value)."""
    fit_on = df if fit_on is None else fit_on
    mode = most_frequent(fit_on, col).first()[col]
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(mode)))


def bin_quantiles(
    df: DataFrame, col: str, probs: Sequence[float] = (0.25, 0.5, 0.75), fit_on: DataFrame | None = None, out: str | None = None
) -> DataFrame:
    """Right-closed levels 1..len(probs)+1 at the exact quantiles of ``fit_on``'s ``col``."""
    fit_on = df if fit_on is None else fit_on
    row = exact_quantiles(fit_on, col, probs, names=[f"_q{i}" for i in range(len(probs))]).first()
    edges = [F.lit(row[f"_q{i}"]).cast("double") for i in range(len(probs))]
    return df.withColumn(out or col, bin_edges(col, edges))
