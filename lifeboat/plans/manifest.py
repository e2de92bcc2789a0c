"""The passenger manifest: schema, fixed codes and readers.

A manifest is one row per passenger with the twelve columns of the CSV export
(``PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare,
Cabin, Embarked``). The unlabelled form lacks ``Survived``.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifeboat.functions.codes import extract_token
from lifeboat.operators.dedupe import drop_copies
from lifeboat.workspace import SCHEMA_PREFIX, working_table

COLUMNS = ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked"]
ATTRIBUTES = COLUMNS[1:]
UNLABELLED_COLUMNS = [c for c in COLUMNS if c != "Survived"]

# Declared type of each export column, in file order.
COLUMN_TYPES = {
    "PassengerId": T.LongType(),
    "Survived": T.IntegerType(),
    "Pclass": T.IntegerType(),
    "Name": T.StringType(),
    "Sex": T.StringType(),
    "Age": T.DoubleType(),
    "SibSp": T.IntegerType(),
    "Parch": T.IntegerType(),
    "Ticket": T.StringType(),
    "Fare": T.DoubleType(),
    "Cabin": T.StringType(),
    "Embarked": T.StringType(),
}
SCHEMA = T.StructType([T.StructField(c, COLUMN_TYPES[c], True) for c in COLUMNS])
UNLABELLED_SCHEMA = T.StructType([T.StructField(c, COLUMN_TYPES[c], True) for c in UNLABELLED_COLUMNS])

# Header line of a CSV export.
HEADER = ",".join(COLUMNS)

# A title is the first run of ASCII letters directly followed by a full stop.
TITLE_PATTERN = r"([A-Za-z]+\.)"

# Title groups: 1 Mr, 2 Miss, 3 Mrs, 4 Master, 5 rare or noble titles; exact, case-sensitive.
TITLE_CODES = {
    "Mr.": 1,
    "Miss.": 2,
    "Ms.": 2,
    "Mlle.": 2,
    "Mrs.": 3,
    "Mme.": 3,
    "Master.": 4,
    "Capt.": 5,
    "Col.": 5,
    "Countess.": 5,
    "Don.": 5,
    "Dona.": 5,
    "Dr.": 5,
    "Jonkheer.": 5,
    "Lady.": 5,
    "Major.": 5,
    "Rev.": 5,
    "Sir.": 5,
}

# Sex codes.
SEX_CODES = {"male": 0, "female": 1}

# Port of embarkation codes: Queenstown 1, Cherbourg 2, Southampton 3.
PORT_CODES = {"Q": 1, "C": 2, "S": 3}

# Right-closed age band edges; a still-missing age goes to band 1.
AGE_EDGES = [14, 28, 42, 56]
AGE_DEFAULT_BAND = 1

# Fare level cut points are these quantiles of the recorded fares.
FARE_PROBS = [0.25, 0.5, 0.75]

# Model features, in feature-vector order.
FEATURES = ["Pclass", "Title", "Sex", "Age", "Fare", "Embarked", "BeingAlone"]
LABEL = "Survived"
ID = "PassengerId"

# Manifest columns the seven features are computed from (Ticket and Cabin are not used).
FEATURE_INPUTS = ["Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked"]
UNLABELLED_FEATURE_INPUTS = [c for c in FEATURE_INPUTS if c != "Survived"]

# Default seed of the reproducible split.
DEFAULT_SEED = 42


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` of a data folder, or of a catalog schema given as ``schema:<schema>``."""
    if data_dir.startswith(SCHEMA_PREFIX):
        return spark.table(f"{data_dir.removeprefix(SCHEMA_PREFIX)}.{name}")
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled manifest as stored, repeated rows included."""
    return read_table(spark, data_dir, "manifest")


def passengers(spark: SparkSession, data_dir: str, table: str = "manifest", columns=None) -> DataFrame:
    """One row per PassengerId, with ``columns`` (default: all) and the id.

    Rows sharing an id are copies, so any one is the passenger; see
    :func:`lifeboat.operators.dedupe.drop_copies` for why this is a hash
    aggregation with a map-side partial step.
    """
    df = read_table(spark, data_dir, table)
    if columns is not None:
        df = df.select(ID, *[c for c in columns if c != ID])
    return drop_copies(df, ID)


def stored_passengers(spark: SparkSession, data_dir: str, columns) -> AbstractContextManager[DataFrame]:
    """The passengers of the manifest as a written table, for the steps of one run that read them repeatedly.

    ``Name`` holds the name's title alone, all that features use: it is looked for once, not by every step.
    """
    rows = read_table(spark, data_dir, "manifest").select(ID, *[c for c in columns if c != ID])
    if "Name" in rows.columns:
        rows = rows.withColumn("Name", extract_token("Name", TITLE_PATTERN, 1))
    return working_table(drop_copies(rows, ID))


def fingerprint(spark: SparkSession, data_dir: str, table: str = "manifest") -> str:
    """Text that changes whenever the table's files change; no column is read for it."""
    files = read_table(spark, data_dir, table).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    row = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()
    return f"{row[0]}-{row[1]}"
