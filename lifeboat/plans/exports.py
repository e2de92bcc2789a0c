"""From raw manifest exports to evaluated survival models, by way of named catalog tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.operators.validate import failed_rules
from lifeboat.plans import manifest as m
from lifeboat.plans.changes import passenger_rules
from lifeboat.plans.features import build_feature_table
from lifeboat.plans.ingest import ingest_manifest_csv
from lifeboat.plans.models import compare_models
from lifeboat.workspace import SCHEMA_PREFIX, output_path, save_named_table, source_tag


def split_clean(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Loaded manifest rows as the clean manifest, one row per passenger, and what is set aside.

    Equal rows count once. Set aside are rows without an id (``missing_id``), ids that still have
    several different rows (``conflicting_rows``) and passengers that fail a rule, one row for each
    (the rule's name). Columns of the second: PassengerId, reason, rows. ``rows`` is a written table.
    """
    per_id = rows.select(*m.COLUMNS).distinct().groupBy(m.ID).agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.struct(*m.ATTRIBUTES)).alias("_row"))
    identified = F.col(m.ID).isNotNull()
    single = per_id.where(identified & (F.col("rows") == 1)).select(m.ID, "_row.*")
    rules = passenger_rules()
    failed = F.lit(False)
    for condition in rules.values():
        failed = failed | condition
    unclear = per_id.where(~identified | (F.col("rows") > 1)).select(
        m.ID, F.when(identified, "conflicting_rows").otherwise("missing_id").alias("reason"), "rows")
    broken = failed_rules(single, [m.ID], rules)
    broken = broken.toDF(m.ID, "reason").withColumn("rows", F.lit(1).cast("long"))
    return single.where(~failed), unclear.unionByName(broken)


def train_from_exports(spark: SparkSession, data_dir: str, seed: int = m.DEFAULT_SEED, schema: str | None = None) -> DataFrame:
    """Load the exports, clean them, save the clean manifest as a catalog table, and train and evaluate
    the four models from that table.

    ``schema`` (default: ``exports_`` and a tag of the input folder) gets the tables ``manifest``,
    ``manifest_set_aside``, ``features`` and ``model_accuracy``. Rejected lines go to the load's
    quarantine table. Every job that takes an input folder also takes ``schema:<schema>``.
    """
    schema = schema or "exports_" + re.sub(r"\W", "_", source_tag(data_dir)).lower()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")

    def save(df: DataFrame, name: str) -> DataFrame:
        return save_named_table(df, f"{schema}.{name}", output_path(spark, data_dir, "tables", f"exports/{name}"))

    clean, set_aside = split_clean(ingest_manifest_csv(spark, data_dir))
    save(set_aside, "manifest_set_aside")
    passengers = save(clean, "manifest").count()
    source = f"{SCHEMA_PREFIX}{schema}"
    save(build_feature_table(spark, source), "features")
    result = compare_models(spark, source, seed).select(
        "model", F.lit(passengers).cast("long").alias("passengers"), "test_rows", "correct", "accuracy")
    return save(result.coalesce(1), "model_accuracy")
