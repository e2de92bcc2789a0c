"""Column expressions on texts.

White space is the six ASCII characters space, tab, line feed, vertical tab, form feed and
carriage return; a word is a longest run of anything else. A null text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_count(text: Column) -> Column:
    """Number of words as a long."""
    return F.size(words(text)).cast("long")


def without_spaces(text: Column) -> Column:
    """The text with every white-space character deleted; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, "")


def fold_of(doc_id: Column, folds: int) -> Column:
    """Stable fold number of a document: crc32 of the id's text modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def fingerprint(*values: Column) -> list[Column]:
    """Two independent 64-bit hashes of the values, named ``mark_a`` and ``mark_b``."""
    return [
        F.xxhash64(F.lit(0), *values).alias("mark_a"),
        F.xxhash64(F.lit(1), *values).alias("mark_b"),
    ]
