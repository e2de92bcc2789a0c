"""Token extraction and fixed category codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_token(col: str | Column, pattern: str, group: int = 1) -> Column:
    """Capture ``group`` of the first match of ``pattern``; ``''`` without a match, null for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, pattern, group)


def encode(col: str | Column, mapping: Mapping, default=None) -> Column:
    """Map values through a fixed, case-sensitive table; unknown values give ``default``.

    The table is a literal map, so the lookup is one hash probe inside generated
    code and the codes never depend on the data.
    """
    c = F.col(col) if isinstance(col, str) else col
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    looked_up = F.try_element_at(F.create_map(*pairs), c)
    if default is None:
        return looked_up
    return F.coalesce(looked_up, F.lit(default))
