"""Keeping the manifest current: deduplication, validation and the correction feed.

The correction feed holds upserts (a passenger's full new row) and deletes.
For every passenger the correction with the latest ``changed_at`` wins (ties:
larger change id), however late it arrived.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.operators.dedupe import drop_copies
from lifeboat.operators.changes import as_of, late_changes, latest_state, version_history, winning_changes
from lifeboat.operators.validate import failed_rules
from lifeboat.plans import manifest as m
from lifeboat.plans.features import title
from lifeboat.workspace import output_path, read_current, write_table

MANIFEST_TABLE = "manifest"
WINNERS_TABLE = "manifest_change_winners"
QUARANTINE_TABLE = "manifest_quarantine"

# Default moment of the point-in-time manifest: midway through the feed's two months.
DEFAULT_AS_OF = datetime(2026, 6, 1, 0, 0, 0, tzinfo=timezone.utc)


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correction feed with each change once (redeliveries are identical copies)."""
    return drop_copies(m.read_table(spark, data_dir, "manifest_changes"), "change_id")


def dedupe_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per passenger id, values unchanged; written as the deduplicated manifest table."""
    return write_table(m.passengers(spark, data_dir), output_path(spark, data_dir, "tables", "manifest_deduplicated"))


def passenger_rules():
    """Failure conditions of the rows the survival features cannot encode (never null)."""
    t = title()
    known_title = t.isin(*m.TITLE_CODES.keys())
    return {
        "title": F.coalesce(~known_title, F.lit(True)),
        "sex": F.coalesce(~F.col("Sex").isin(*m.SEX_CODES.keys()), F.lit(True)),
        "port": F.coalesce(~F.col("Embarked").isin(*m.PORT_CODES.keys()), F.lit(False)),
        "family": F.col("SibSp").isNull() | F.col("Parch").isNull(),
        "class": F.coalesce(~F.col("Pclass").isin(1, 2, 3), F.lit(True)),
        "label": F.coalesce(~F.col("Survived").isin(0, 1), F.lit(True)),
    }


def validate_manifest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers failing an encoding rule, one row per failed rule, written to the quarantine table."""
    flagged = failed_rules(m.passengers(spark, data_dir, columns=["Name", "Sex", "Embarked", "SibSp", "Parch", "Pclass", m.LABEL]), [m.ID], passenger_rules())
    return write_table(flagged, output_path(spark, data_dir, "tables", QUARANTINE_TABLE))


def upsert_manifest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the correction feed into the manifest table so each passenger holds its latest state.

    Beside the merged table, the winning change of every passenger is kept with its
    time and id, deletes included. A run adds the feed to the last complete version
    of these winners, writes the next version, and then rebuilds the merged table from
    it and the input manifest. So feeds may come in parts and in any order, new
    passengers of the manifest enter, the same feed again changes nothing, and a
    stop at any point loses no earlier change. Merge different feeds one after another.
    """
    winners = output_path(spark, data_dir, "tables", WINNERS_TABLE)
    feed = winning_changes(m.read_table(spark, data_dir, "manifest_changes"), m.ID, m.ATTRIBUTES)
    earlier = read_current(spark, winners)
    if earlier is not None:
        feed = winning_changes(feed.unionByName(earlier), m.ID, m.ATTRIBUTES)
    kept = write_table(feed, winners)
    merged = latest_state(m.read_table(spark, data_dir, "manifest").select(*m.COLUMNS), kept, m.ID, m.ATTRIBUTES)
    return write_table(merged, output_path(spark, data_dir, "tables", MANIFEST_TABLE))


def manifest_as_of(spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The labelled manifest as it stood at ``moment``: corrections made up to then applied.

    Give ``moment`` with a time zone; a naive value is read in the Python process's local time.
    """
    return as_of(m.passengers(spark, data_dir), changes(spark, data_dir), m.ID, m.ATTRIBUTES, moment)


def passenger_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every passenger with validity intervals, written as the history table."""
    hist = version_history(m.passengers(spark, data_dir), changes(spark, data_dir), m.ID, m.ATTRIBUTES)
    return write_table(hist, output_path(spark, data_dir, "tables", "manifest_history"))


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections that reached the feed after a newer correction of the same passenger."""
    return late_changes(changes(spark, data_dir), m.ID)
