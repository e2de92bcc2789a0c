"""What the coded features say about survival, and whether new passengers look like the known ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.operators import associations as assoc
from lifeboat.plans import manifest as m
from lifeboat.plans.features import build_feature_table, unlabelled_features, write_feature_table


def feature_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-squared and Cramer's V between survival and each feature, and between the features:
    which features carry information, and which repeat another."""
    return assoc.associations(build_feature_table(spark, data_dir), [m.LABEL, *m.FEATURES], "passengers")


def survival_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every segment of passengers with equal codes in one to seven features, with its survival rate
    and the correlation between belonging to it and surviving (null when all or none survived)."""
    found = assoc.segments(build_feature_table(spark, data_dir), m.FEATURES, F.col(m.LABEL) == 1)
    k, size, n, s = (F.col(c).cast("double") for c in ("k", "m", "n", "s"))
    return found.select(
        *m.FEATURES, F.col("m").alias("passengers"), F.col("k").alias("survivors"), (k / size).alias("survival_rate"),
        F.when((s > 0) & (s < n), (k * n - size * s) / F.sqrt(size * s * (n - size) * (n - s))).alias("association"),
    )


def unlabelled_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the unlabelled passengers' codes are from the labelled ones', feature by feature, with the
    passengers whose code the models never saw or that have none."""
    stats, labelled = write_feature_table(spark, data_dir)
    drift = assoc.code_drift(labelled, unlabelled_features(spark, data_dir, stats), m.FEATURES)
    return drift.withColumnRenamed("missing", "unscorable")
