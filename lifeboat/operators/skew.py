"""Splitting per-key ordered work into time ranges, so no task sorts a whole key.

Every key's rows are cut into ranges of fixed length on the time column, with no threshold and no
counting pass. Ordered work runs per (key, range) and is stitched with a small table of totals per
range, joined on key and range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEGMENT = "_seg"
RANGE_MICROS = 6 * 3600 * 1_000_000


def time_range(micros: Column) -> Column:
    """Number of the time range of ``micros`` (since 1970); rows without a time come before all ranges."""
    return F.coalesce(F.floor(micros / RANGE_MICROS), F.lit(-(2**40))).cast("long")
