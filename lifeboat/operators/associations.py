"""How coded columns relate: contingency tables, segments and shifts between two tables.

All operators start from the distinct combinations of codes with their number of rows, so
everything after the first aggregation works on a few thousand rows whatever the table's size.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def associations(df: DataFrame, columns: Sequence[str], count_name: str = "n") -> DataFrame:
    """Chi-squared and Cramer's V of every pair of ``columns``, taken as categories without order.

    One row per pair, ``variable_a`` being the earlier column. Only rows with both values count.
    Both measures are null when either column has fewer than two values among them.
    """
    pairs = list(combinations(columns, 2))
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))
    cells = counted.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(a).alias("variable_a"), F.lit(b).alias("variable_b"),
                 F.col(a).cast("string").alias("_a"), F.col(b).cast("string").alias("_b"))
        for a, b in pairs
    ]))).where(F.col("_a").isNotNull() & F.col("_b").isNotNull())
    pair = ["variable_a", "variable_b"]
    cells = cells.groupBy(*pair, "_a", "_b").agg(F.sum("_rows").alias("_observed"))
    total = lambda *by: F.sum("_observed").over(Window.partitionBy(*pair, *by))
    expected = total("_a").cast("double") * total("_b") / total()
    measured = cells.withColumn("_expected", expected).groupBy(*pair).agg(
        F.sum("_observed").alias(count_name),
        F.count_distinct("_a").alias("_r"), F.count_distinct("_b").alias("_c"), F.count(F.lit(1)).alias("_cells"),
        F.sum((F.col("_observed") - F.col("_expected")) ** 2 / F.col("_expected")).alias("_seen"),
        F.sum("_expected").alias("_expected"),
    )
    # A combination that no row has adds what was expected of it: the rest of all expected rows.
    unseen = F.when(F.col("_cells") < F.col("_r") * F.col("_c"), F.col(count_name) - F.col("_expected")).otherwise(0.0)
    smaller = F.least("_r", "_c")
    chi_squared = F.when(smaller > 1, F.col("_seen") + unseen)
    spine = df.sparkSession.createDataFrame(pairs, "variable_a string, variable_b string").coalesce(1)
    return spine.join(measured, pair, "left").select(
        *pair, F.coalesce(count_name, F.lit(0)).cast("long").alias(count_name), chi_squared.alias("chi_squared"),
        F.sqrt(chi_squared / (F.col(count_name) * (smaller - 1))).alias("cramers_v"),
    )


def segments(df: DataFrame, features: Sequence[str], positive) -> DataFrame:
    """Rows and positive rows of every segment: all rows with given codes in one or more features.

    A feature that the segment leaves free is null; a null code defines no segment. Segments that
    hold the same rows as one with a feature less are left out. Columns: the features, ``m`` rows,
    ``k`` positive rows, and ``n`` and ``s``, the same for the whole table.
    """
    counted = df.groupBy(*features).agg(F.count(F.lit(1)).alias("_m"), F.count_if(positive).alias("_k"))
    free = lambda c: F.grouping(c) == 1
    kept = F.lit(True)
    for c in features:
        kept = kept & (F.col(f"_free_{c}") | F.col(c).isNotNull())
    cube = counted.cube(*features).agg(
        F.sum("_m").alias("m"), F.sum("_k").alias("k"), *[free(c).alias(f"_free_{c}") for c in features]
    ).where(kept)

    def name(without: str | None = None):
        return F.concat_ws(",", *[F.lit("*") if c == without else F.coalesce(F.col(c).cast("string"), F.lit("*")) for c in features])

    # Each segment beside those with one feature less; the whole table is the segment without features.
    wider = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), name(c)) for c in features]))
    named = cube.select(*features, "m", "k", name().alias("_name"), wider.alias("_wider"))
    sizes = named.select(F.col("_name").alias("_parent"), F.col("m").alias("_parent_m"))
    whole = named.where(F.size("_wider") == 0).select(F.col("m").alias("n"), F.col("k").alias("s"))
    same = named.select("_name", "m", F.explode("_wider").alias("_parent")).join(sizes, "_parent").where("m = _parent_m")
    return (
        named.where(F.size("_wider") > 0).join(same.select("_name").distinct(), "_name", "left_anti")
        .join(F.broadcast(whole), F.lit(True)).drop("_name", "_wider")
    )


def code_shares(df: DataFrame, features: Sequence[str], name: str) -> DataFrame:
    """Rows per feature and code (null being a code), as feature, code and ``name``."""
    counted = df.groupBy(*features).agg(F.count(F.lit(1)).alias("_rows"))
    long = counted.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("code")) for c in features
    ])))
    return long.groupBy("feature", "code").agg(F.sum("_rows").alias(name))


def code_drift(base: DataFrame, other: DataFrame, features: Sequence[str]) -> DataFrame:
    """How far the codes of ``other`` are distributed from those of ``base``, one row per feature.

    ``distance`` is half the sum of absolute differences between shares (null when a table is
    empty), ``unseen`` counts rows of ``other`` with a non-null code that ``base`` lacks, and
    ``missing`` those with a null code.
    """
    a, b = code_shares(base, features, "_a"), code_shares(other, features, "_b")
    none = F.lit(0).cast("long")
    both = a.join(b, a["feature"].eqNullSafe(b["feature"]) & a["code"].eqNullSafe(b["code"]), "full").select(
        F.coalesce(a["feature"], b["feature"]).alias("feature"), F.coalesce(a["code"], b["code"]).alias("code"),
        F.coalesce("_a", none).alias("_a"), F.coalesce("_b", none).alias("_b"),
    )
    total = lambda c: F.sum(c).over(Window.partitionBy("feature"))
    measured = both.withColumn("_gap", F.abs(
        F.try_divide(F.col("_a"), total("_a")) - F.try_divide(F.col("_b"), total("_b")))).groupBy("feature").agg(
        (F.sum("_gap") / 2).alias("distance"),
        F.sum(F.when((F.col("_a") == 0) & F.col("code").isNotNull(), F.col("_b")).otherwise(none)).alias("unseen"),
        F.sum(F.when(F.col("code").isNull(), F.col("_b")).otherwise(none)).alias("missing"),
    )
    spine = base.sparkSession.createDataFrame([(c,) for c in features], "feature string").coalesce(1)
    return spine.join(measured, "feature", "left").select(
        "feature", "distance", F.coalesce("unseen", none).alias("unseen"), F.coalesce("missing", none).alias("missing"))
