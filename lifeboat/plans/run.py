"""The whole survival analysis in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifeboat.plans import manifest as m
from lifeboat.plans.features import write_feature_table
from lifeboat.plans.models import evaluate_models, score_unlabelled
from lifeboat.plans.reports import profile_manifest, write_survival_reports


def end_to_end_survival_run(spark: SparkSession, data_dir: str, seed: int = m.DEFAULT_SEED) -> DataFrame:
    """Profile, report, prepare features, split, train and evaluate four models, and score
    unlabelled passengers; returns the model accuracy table.

    The manifest is deduplicated once for the reports, the feature table and the evaluation; scoring
    trains on the written feature table. Every output is published when it is complete, so a
    rerun after a stop leaves no partial or doubled tables.
    """
    profile_manifest(spark, data_dir)
    with m.stored_passengers(spark, data_dir, m.FEATURE_INPUTS) as p:
        write_survival_reports(spark, data_dir, p)
        fitted = write_feature_table(spark, data_dir, p)
        accuracy = evaluate_models(spark, data_dir, seed, passengers=p)
    score_unlabelled(spark, data_dir, trained=lambda: fitted)
    return accuracy
