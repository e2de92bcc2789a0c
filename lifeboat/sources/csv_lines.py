"""Parse raw CSV export lines into typed rows, with a reason for every rejected line.

Input is a line table: ``file_name``, ``line_no`` (1-based) and ``line`` (the
text without its newline), one row per physical line. Rules:

* cleaning drops a leading byte-order mark and one trailing carriage return;
* blank lines and lines equal to the header are skipped;
* fields are split at commas outside double quotes; a quoted field loses its
  enclosing quotes and a doubled quote inside becomes one; an odd number of
  quotes (an unclosed quote) makes the line invalid;
* an empty field is null; integers are an optional minus sign and digits,
  doubles plain decimal notation; strings are kept exactly.

Everything is a column expression over each line, evaluated in generated code
with no shuffle and no Python, so parsing scales with the number of lines and
a file's lines may sit in any partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One field after its leading comma: characters other than comma and quote, or
# whole quoted segments (which may hold commas). Matching it repeatedly over
# "," + line yields the fields in one linear pass.
FIELD = r',((?:[^,"]++|"[^"]*+")*+)'
INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

SKIPPED, DATA = "skipped", "data"
FIELD_COUNT, BAD_VALUE = "field_count", "bad_value"


def clean(line: Column) -> Column:
    """Drop a leading byte-order mark and one trailing carriage return."""
    no_bom = F.regexp_replace(line, "^\ufeff", "")
    return F.regexp_replace(no_bom, "\r\\z", "")


def unquote(field: Column) -> Column:
    """Strip enclosing double quotes and undouble inner quotes; unquoted fields are unchanged."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def convert(text: Column, dtype: T.DataType) -> Column:
    """Typed value of a field's text; null when empty or when it does not convert."""
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        value = F.when(text.rlike(INTEGER_TEXT), text.try_cast(dtype))
    elif isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast(dtype))
    else:
        value = text
    return F.when(text != "", value)


def parse_lines(lines: DataFrame, schema: T.StructType, header: str, line_col: str = "line") -> DataFrame:
    """Annotate every line: ``_kind`` (skipped or data), ``reason`` (null when valid) and
    one typed column per schema field (null when missing, empty or not convertible).
    """
    cleaned = clean(F.col(line_col))
    quotes = F.length(cleaned) - F.length(F.regexp_replace(cleaned, '"', ""))
    # The split runs inside a generator so that its result is a materialised
    # column: filters on the outcome (pushed below later projections) then
    # read the fields instead of splitting the line again for every reference.
    split = F.struct(
        cleaned.alias("_clean"),
        ((quotes % 2) == 1).alias("_unclosed"),
        F.transform(F.regexp_extract_all(F.concat(F.lit(","), cleaned), F.lit(FIELD), 1), unquote).alias("_fields"),
    )
    n = len(schema.fields)
    staged = lines.select("*", F.inline(F.array(split))).select(
        "*",
        F.when((F.col("_clean") == "") | (F.col("_clean") == header), F.lit(SKIPPED)).otherwise(F.lit(DATA)).alias("_kind"),
        ((F.size("_fields") == n) & ~F.col("_unclosed")).alias("_ok"),
    )
    texts = [F.when(F.col("_ok"), F.col("_fields")[i]) for i in range(n)]
    typed = staged.select(
        "*",
        *[t.alias(f"_t{i}") for i, t in enumerate(texts)],
        *[convert(t, f.dataType).alias(f.name) for t, f in zip(texts, schema.fields)],
    )
    any_bad = F.lit(False)
    for i, f in enumerate(schema.fields):
        any_bad = any_bad | F.coalesce((F.col(f"_t{i}") != "") & F.col(f.name).isNull(), F.lit(False))
    reason = (
        F.when(F.col("_kind") != DATA, F.lit(None).cast("string"))
        .when(~F.col("_ok"), F.lit(FIELD_COUNT))
        .when(any_bad, F.lit(BAD_VALUE))
    )
    return typed.select(*lines.columns, "_kind", reason.alias("reason"), *schema.fieldNames())


def valid_rows(parsed: DataFrame, schema: T.StructType, keys: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Typed rows of valid data lines, with their position columns."""
    return parsed.where((F.col("_kind") == DATA) & F.col("reason").isNull()).select(*keys, *schema.fieldNames())


def rejected_lines(parsed: DataFrame, keys: Sequence[str] = ("file_name", "line_no"), line_col: str = "line") -> DataFrame:
    """Invalid data lines as stored, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*keys, line_col, "reason")


def positional_rows(parsed: DataFrame, schema: T.StructType, keys: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Headerless import: every data line with the right field count, fields typed by position,
    values that do not convert set to null instead of rejecting the line."""
    return parsed.where((F.col("_kind") == DATA) & ~F.coalesce(F.col("reason") == FIELD_COUNT, F.lit(False))).select(
        *keys, *schema.fieldNames()
    )


def load_summary(parsed: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Per file: lines, skipped, valid and rejected counts (lines = skipped + valid + rejected)."""
    return parsed.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_kind") == SKIPPED).alias("skipped"),
        F.count_if((F.col("_kind") == DATA) & F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Line table of CSV export files on storage: file_name, line_no, line.

    Lines end at ``\\n`` alone; carriage returns are kept for :func:`clean`, and a byte-order
    mark at the start of a file is dropped. Spark splits large files between tasks. A line's
    number is its place in its split plus the lines of the file's earlier splits, which a first
    pass counts: one row per split, joined by file and split.
    """
    split = ["_file", "_start"]
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy(*split).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines")).select(
        *split, (F.col("_first") - F.coalesce(F.sum("_lines").over(earlier), F.lit(0))).alias("_offset")
    )
    return lines.join(splits, split).select(
        "file_name", (F.col("_id") - F.col("_offset") + 1).cast("int").alias("line_no"), "line"
    )
