"""Loading raw manifest CSV exports into typed tables.

The raw exports arrive as a line table (``manifest_lines``: file, line number,
text). Valid data lines become rows of the declared 12-column schema; invalid
ones go to a quarantine table with a reason; a load summary audits every file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifeboat.plans import manifest as m
from lifeboat.sources.csv_lines import (
    load_summary,
    parse_lines,
    positional_rows,
    read_export_lines,
    rejected_lines,
    valid_rows,
)
from lifeboat.workspace import output_path, save_named_table, write_table

LOADED_TABLE = "manifest_loaded"
REJECTED_TABLE = "manifest_rejected"


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line annotated with its kind, reason and typed fields."""
    return parse_lines(m.read_table(spark, data_dir, "manifest_lines"), m.SCHEMA, m.HEADER)


def ingest_manifest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports with the declared schema: valid rows to the manifest table, invalid lines to quarantine.

    A rerun over the same files leaves both tables unchanged. Each is one pass over
    the lines: large exports are not kept in between.
    """
    parsed = parsed_lines(spark, data_dir)
    write_table(rejected_lines(parsed), output_path(spark, data_dir, "tables", REJECTED_TABLE))
    return write_table(valid_rows(parsed, m.SCHEMA), output_path(spark, data_dir, "tables", LOADED_TABLE))


def ingest_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data lines the CSV load rejects, each with its reason (field_count or bad_value)."""
    return rejected_lines(parsed_lines(spark, data_dir))


def conform_positional_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headerless import: fields named and typed by position, unconvertible values set to null."""
    return positional_rows(parsed_lines(spark, data_dir), m.SCHEMA)


def ingest_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, skipped, valid and rejected counts, written as the load audit table."""
    return write_table(load_summary(parsed_lines(spark, data_dir)), output_path(spark, data_dir, "tables", "load_audit"))


def load_export_files(
    spark: SparkSession, folder: str, table: str = "manifest_exports", quarantine: str = "manifest_exports_rejected"
) -> DataFrame:
    """Load a folder of CSV export files into the catalog table ``table``, invalid lines into ``quarantine``.

    Both tables are replaced, so loading the same folder again leaves them unchanged. Each is one
    pass over the files: large exports are not kept in between.
    """
    parsed = parse_lines(read_export_lines(spark, folder), m.SCHEMA, m.HEADER)
    save_named_table(rejected_lines(parsed), quarantine, output_path(spark, folder, "tables", quarantine))
    return save_named_table(valid_rows(parsed, m.SCHEMA), table, output_path(spark, folder, "tables", table))
