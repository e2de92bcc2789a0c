"""Streaming passenger jobs: ingest, deduplication, class rates, correction feed and scoring.

Each ``*_stream`` function builds and returns a started (or startable) query
over a source folder; the ``stream_*`` job functions run one to completion
over a data folder and return its result table, which equals the batch job's.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from lifeboat.functions.rates import half_up_ratio
from lifeboat.operators import models as ml
from lifeboat.operators.changes import latest_state, winning_changes
from lifeboat.plans import manifest as m
from lifeboat.plans.features import encode_passengers, write_feature_table
from lifeboat.plans.models import whole_manifest_model
from lifeboat.sources.csv_lines import parse_lines, rejected_lines, valid_rows
from lifeboat.streaming.common import batch_writer, read_batches, run, source
from lifeboat.workspace import (
    current_version,
    delete_files,
    new_version,
    output_path,
    publish,
    read_current,
    stream_checkpoint,
    write_files,
    write_table,
)

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
LOADED_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()), *m.SCHEMA.fields])
REJECTED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
])
CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("PassengerId", T.LongType()),
    T.StructField("op", T.StringType()), T.StructField("changed_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()), *m.SCHEMA.fields[1:],
])

def table_source(data_dir: str, name: str) -> str:
    """Stream path of a table: a glob matching ``<name>.parquet`` whether it is one file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


# Ingest of CSV export lines.


def ingest_stream(spark: SparkSession, lines_source: str, loaded_path: str, rejected_path: str,
                  max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """Parse arriving export-line files; append valid rows and rejected lines per micro-batch.

    A file's lines arrive together, and every rule is per line, so each batch
    is parsed on its own. Both outputs of a batch go to that batch's folders.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch, m.SCHEMA, m.HEADER).persist()
        try:
            batch_writer(rejected_path, rejected_lines)(parsed, batch_id)
            batch_writer(loaded_path, lambda b: valid_rows(b, m.SCHEMA))(parsed, batch_id)
        finally:
            parsed.unpersist()

    return source(spark, lines_source, LINE_SCHEMA, max_files_per_trigger).writeStream.foreachBatch(write)


def stream_ingest_manifest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load export-line files as they arrive; returns the loaded rows (rejected lines go to quarantine)."""
    loaded = output_path(spark, data_dir, "streams", "manifest_loaded")
    rejected = output_path(spark, data_dir, "streams", "manifest_rejected")
    run(ingest_stream(spark, table_source(data_dir, "manifest_lines"), loaded, rejected),
        stream_checkpoint(spark, data_dir, "ingest"))
    return read_batches(spark, loaded, LOADED_SCHEMA)


# Deduplication.


def dedupe_stream(spark: SparkSession, manifest_source: str, out_path: str, schema: T.StructType = m.SCHEMA,
                  max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """Emit each passenger id once: streaming deduplication (ids seen so far are state) into a parquet sink."""
    rows = source(spark, manifest_source, schema, max_files_per_trigger).dropDuplicates([m.ID])
    return rows.writeStream.format("parquet").option("path", out_path).outputMode("append")


def stream_dedupe_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the manifest as it streams in; returns the deduplicated table."""
    out = output_path(spark, data_dir, "streams", "manifest_deduplicated")
    run(dedupe_stream(spark, table_source(data_dir, "manifest"), out), stream_checkpoint(spark, data_dir, "dedupe"))
    return spark.read.schema(m.SCHEMA).parquet(out)


# Survival rate per class.


def class_rate_stream(spark: SparkSession, manifest_source: str, out_path: str,
                      max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """Running survival rate per class over distinct passengers; the result table is replaced after
    every micro-batch (complete output, so a replayed batch rewrites the same table)."""
    rows = source(spark, manifest_source, m.SCHEMA, max_files_per_trigger).dropDuplicates([m.ID])
    agg = rows.groupBy("Pclass").agg(F.sum(m.LABEL).alias("_s"), F.count(m.LABEL).alias("_n"))
    result = agg.select("Pclass", half_up_ratio(F.col("_s"), F.col("_n")).alias("SurvivalRate"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.coalesce(1), out_path)

    return result.writeStream.outputMode("complete").foreachBatch(write)


def stream_rate_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate per class maintained over the streaming manifest; returns the final table."""
    out = output_path(spark, data_dir, "streams", "rate_by_class")
    run(class_rate_stream(spark, table_source(data_dir, "manifest"), out), stream_checkpoint(spark, data_dir, "rate_by_class"))
    return read_current(spark, out)


# Correction feed.


def merging_stream(spark: SparkSession, changes_source: str, base: DataFrame, table_path: str,
                   max_files_per_trigger: int | None = None, kept_versions: int = 10) -> DataStreamWriter:
    """Merge every micro-batch of changes into the manifest table at ``table_path``.

    The stream's state is the winning change of every changed passenger, deletes included, so late
    older changes stay without effect. Each micro-batch writes ``base`` with all winners applied as
    the table's next version; a replayed one writes the same rows again. Of the versions that this
    run writes, the latest ``kept_versions`` stay for readers. A new checkpoint starts a new state.
    """
    winners = winning_changes(source(spark, changes_source, CHANGE_SCHEMA, max_files_per_trigger), m.ID, m.ATTRIBUTES)
    written: list[str] = []

    def merge(batch: DataFrame, batch_id: int | None = None) -> None:
        version = new_version(table_path)
        write_files(latest_state(base.select(*m.COLUMNS), batch, m.ID, m.ATTRIBUTES), version)
        publish(spark, version)
        written.append(version)
        if len(written) > kept_versions:
            delete_files(spark, written.pop(0))

    if current_version(spark, table_path) is None:
        merge(spark.createDataFrame([], CHANGE_SCHEMA))
    return winners.writeStream.outputMode("complete").foreachBatch(merge)


def stream_upsert_manifest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the correction feed as it arrives, batch by batch; returns the merged manifest."""
    table = output_path(spark, data_dir, "streams", "manifest_current")
    run(merging_stream(spark, table_source(data_dir, "manifest_changes"), m.manifest(spark, data_dir), table),
        stream_checkpoint(spark, data_dir, "upsert_winners"))
    return read_current(spark, table)


# Scoring.


def scoring_stream(spark: SparkSession, unlabelled_source: str, model: PipelineModel, statistics: DataFrame,
                   out_path: str, max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """Score arriving unlabelled passengers once each with a fitted model and fitted statistics.

    Statistics are joined as a static table and the model is a projection, so the only
    state is the set of passenger ids already scored.
    """
    rows = source(spark, unlabelled_source, m.UNLABELLED_SCHEMA, max_files_per_trigger).dropDuplicates([m.ID])
    encoded = encode_passengers(rows, statistics, label=False)
    scored = ml.score(model, encoded, m.FEATURES, [m.ID])
    return scored.writeStream.format("parquet").option("path", out_path).outputMode("append")


def stream_score_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes predictions for unlabelled passengers as they arrive, each passenger once."""
    stats, features = write_feature_table(spark, data_dir)
    model = whole_manifest_model(spark, data_dir, "naive_bayes", features)
    out = output_path(spark, data_dir, "streams", "unlabelled_predictions")
    run(scoring_stream(spark, table_source(data_dir, "manifest_unlabelled"), model, stats, out),
        stream_checkpoint(spark, data_dir, "score"))
    return spark.read.parquet(out)
