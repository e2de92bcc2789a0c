"""Shared pieces of the streaming jobs: triggers, idempotent batch writers, state store."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lifeboat.workspace import path_exists

BATCH_COLUMN = "batch_id"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep large keyed state in RocksDB instead of executor heap.

    A provider the cluster chose is left alone, and the session's setting is restored.
    """
    current = spark.conf.get(STATE_PROVIDER_CONF, None)
    if current and not current.endswith("HDFSBackedStateStoreProvider"):
        yield
        return
    spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB)
    try:
        yield
    finally:
        if current:
            spark.conf.set(STATE_PROVIDER_CONF, current)
        else:
            spark.conf.unset(STATE_PROVIDER_CONF)


def source(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet file stream over ``path`` (a folder or a glob) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each micro-batch to ``<path>/batch_id=<id>``, replacing
    that folder, so a replayed batch overwrites its own partial attempt."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything written by :func:`batch_writer` to ``path`` (empty when nothing was written)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def start(writer: DataStreamWriter, checkpoint: str, until_done: bool = True, interval: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint: ``until_done`` processes what is available and stops
    (``availableNow``); otherwise it runs every ``interval``."""
    writer = writer.option("checkpointLocation", checkpoint)
    if until_done:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    with rocksdb_state(SparkSession.active()):
        return writer.start()


def run(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = start(writer, checkpoint, until_done=True)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
