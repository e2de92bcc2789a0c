"""Where jobs write their tables, models and checkpoints.

Jobs never pick a machine-local temporary folder. Output goes under one root:
the ``spark.lifeboat.workspace`` setting when present, else a ``lifeboat``
folder inside ``spark.sql.warehouse.dir``, which on a cluster names shared
storage. Lineage is cut in the folder the cluster names in
``spark.checkpoint.dir``.

An output is never overwritten. Every run writes a version of its own,

    <output>/v<time>-<random>/

and publishes it when it is complete; the newest published version is the current one. So runs at
the same time don't disturb each other, a frame that reads an earlier version stays readable, and a
stop midway leaves the version before in use. Old versions stay until the storage's own clean-up
removes them: only its owner knows how long readers need them.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.lifeboat.workspace"

# A data folder given as "schema:<name>" means the catalog tables of that schema.
SCHEMA_PREFIX = "schema:"


def workspace_root(spark: SparkSession) -> str:
    """Root folder of all outputs for this session."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/lifeboat"
    return root.rstrip("/")


def source_tag(data_dir: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs never mix."""
    norm = data_dir if "://" in data_dir or data_dir.startswith(SCHEMA_PREFIX) else os.path.abspath(data_dir)
    base = os.path.basename(norm.rstrip("/")).removeprefix(SCHEMA_PREFIX) or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:8]
    return f"{base}-{digest}"


def output_path(spark: SparkSession, data_dir: str, kind: str, name: str) -> str:
    """Folder of one output: ``<root>/<source tag>/<kind>/<name>``.

    ``kind`` is ``tables``, ``models`` or ``streams``.
    """
    return f"{workspace_root(spark)}/{source_tag(data_dir)}/{kind}/{name}"


def stream_checkpoint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Checkpoint folder of a streaming query.

    Uses ``spark.sql.streaming.checkpointLocation`` when the cluster sets it.
    """
    base = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if base:
        return f"{base.rstrip('/')}/{source_tag(data_dir)}/{name}"
    return output_path(spark, data_dir, "streams", f"_checkpoints/{name}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Checkpoint folder for ``DataFrame.checkpoint``.

    Reads ``spark.checkpoint.dir`` from the session; only when nothing is set
    does it fall back to a folder in the workspace.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = workspace_root(spark) + "/_rdd_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and its file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    hadoop_path, fs = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


# Marks a complete version.
PUBLISHED = "_PUBLISHED"


def new_version(path: str) -> str:
    """Folder for the next version of the output ``path``; no other run writes to it."""
    return f"{path.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, version: str) -> None:
    """Make a completely written version the current one."""
    marker, fs = _file_system(spark, f"{version}/{PUBLISHED}")
    fs.create(marker, True).close()


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest published version of ``path``, or None before the first."""
    pattern, fs = _file_system(spark, f"{path.rstrip('/')}/v*/{PUBLISHED}")
    return max((str(f.getPath().getParent().toString()) for f in fs.globStatus(pattern) or []), default=None)


def write_files(df: DataFrame, folder: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new folder and return a read of it, which cuts the lineage.

    Rows with different values of the columns ``by``, the last ones, lie in different files.
    """
    df.write.partitionBy(*by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the current version of the table at ``path`` and return a read of that version."""
    version = new_version(path)
    written = write_files(df, version)
    publish(df.sparkSession, version)
    return written


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of the table at ``path``, or None before the first."""
    version = current_version(spark, path)
    return spark.read.parquet(version) if version else None


def delete_files(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the present run made itself."""
    made, fs = _file_system(spark, folder)
    fs.delete(made, True)


@contextmanager
def working_table(df: DataFrame, by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """``df`` as a written table that several steps of one run read; deleted when the block ends."""
    spark = df.sparkSession
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/work-{uuid.uuid4().hex}"
    try:
        yield write_files(df, folder, by)
    finally:
        delete_files(spark, folder)


def write_single_csv(df: DataFrame, folder: str, path: str) -> None:
    """Write ``df`` with a header as the one CSV file ``path``, replacing it in one step.

    ``folder`` is a new folder on the same file system, where one task writes the file first.
    """
    spark = df.sparkSession
    df.coalesce(1).write.option("header", True).csv(folder)
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    parts, fs = _file_system(spark, f"{folder}/part-*")
    replace = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    replace[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.globStatus(parts)[0].getPath(), jvm.org.apache.hadoop.fs.Path(path), replace)
    delete_files(spark, folder)


def save_named_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` as a version of ``path``, let the catalog table ``name`` point to it and return
    a read of the table by name."""
    version = new_version(path)
    df.write.mode("overwrite").option("path", version).saveAsTable(name)
    publish(df.sparkSession, version)
    return df.sparkSession.table(name)
