"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lifeboat.workspace import delete_files, ensure_checkpoint_dir

#: Folders of the innermost open :func:`working_space`, or None outside all of them.
_folders: ContextVar[list[str] | None] = ContextVar("staging_folders", default=None)


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Delete all tables staged inside the block when it ends; nothing may read them afterwards."""
    folders: list[str] = []
    token = _folders.set(folders)
    try:
        yield
    finally:
        _folders.reset(token)
        for folder in folders:
            delete_files(spark, folder)


class Staging:
    """Writes intermediate results as parquet and reads them back.

    A written table cuts the lineage, fixes generated ids, and survives lost executors. The
    tables lie under ``spark.checkpoint.dir``; ``drop`` removes those that are no longer read.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{ensure_checkpoint_dir(spark).rstrip('/')}/staging-{uuid.uuid4().hex}"
        self._paths: dict[int, str] = {}
        self._tables: list[DataFrame] = []
        opened = _folders.get()
        if opened is not None:
            opened.append(self.root)

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return a read of what was written."""
        path = f"{self.root}/{len(self._tables)}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._tables.append(table)
        self._paths[id(table)] = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this object wrote."""
        for table in tables:
            path = self._paths.pop(id(table), None)
            if path:
                delete_files(self.spark, path)
