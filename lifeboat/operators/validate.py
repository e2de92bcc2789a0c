"""Rule-based row validation: one output row per row and failed rule."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def failed_rules(df: DataFrame, keys: Sequence[str], rules: Mapping[str, Column], rule_col: str = "rule") -> DataFrame:
    """Rows ``keys + [rule]`` for every rule whose failure condition is true.

    ``rules`` maps a rule name to a condition that is true when the row fails
    it (null counts as passing, so write conditions that are never null). All
    rules are evaluated in one projection and exploded, so there is no union of
    per-rule scans.
    """
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    return df.select(*keys, F.explode(F.filter(names, lambda x: x.isNotNull())).alias(rule_col))
