"""Keeping the survival models in step with the correction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.operators import models as ml
from lifeboat.plans import manifest as m
from lifeboat.plans.changes import upsert_manifest_changes
from lifeboat.plans.features import encode_passengers, fit_feature_statistics
from lifeboat.plans.models import Release, manifest_release, releases, save_release, unlabelled_passengers
from lifeboat.workspace import new_version, publish, working_table, write_files

DAY_MICROS = 86_400_000_000


def refresh_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit statistics and models afresh on the corrected manifest, score the unlabelled passengers
    again and show whose predicted survival changes.

    New statistics, models and predictions are written into one folder and become the current
    version together, last of all: a stop midway leaves the version before complete and in use.
    Corrected passengers without a 0/1 label count for the statistics but are not trained on.
    """
    before = manifest_release(spark, data_dir)
    corrected = upsert_manifest_changes(spark, data_dir).select(m.ID, *m.FEATURE_INPUTS)
    version = new_version(releases(spark, data_dir, "corrected"))
    with working_table(fit_feature_statistics(corrected).coalesce(1)) as stats:
        coded = encode_passengers(corrected, stats).where(F.col(m.LABEL).isin(0, 1))
        after = Release(stats, ml.fit_all(coded, m.FEATURES, m.LABEL, m.DEFAULT_SEED))
        save_release(spark, version, after)
        with working_table(unlabelled_passengers(spark, data_dir)) as passengers:
            sides = [
                release.score(passengers).select(m.ID, "model", *[F.col(c).alias(f"{c}_{side}") for c in ("prediction", "probability")])
                for side, release in (("before", before), ("after", after))
            ]
            compared = sides[0].join(sides[1], [m.ID, "model"]).select(
                m.ID, "model", "prediction_before", "prediction_after", "probability_before", "probability_after",
                (~F.col("prediction_before").eqNullSafe(F.col("prediction_after"))).alias("changed"),
            )
            written = write_files(compared, f"{version}/predictions")
    publish(spark, version)
    return written


def monitor_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly accuracy of the manifest's models on passengers that only the correction feed knows.

    A passenger belongs to the week, named by its Monday in UTC, of the first change that wrote its row.
    """
    release = manifest_release(spark, data_dir)
    known = m.manifest(spark, data_dir).select(m.ID)
    new = upsert_manifest_changes(spark, data_dir).where(F.col(m.LABEL).isin(0, 1)).join(known, m.ID, "left_anti")
    day = F.floor(F.unix_micros("changed_at") / DAY_MICROS)
    # Day 0, 1 January 1970, was a Thursday.
    monday = F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))
    weeks = m.read_table(spark, data_dir, "manifest_changes").where("op = 'upsert'").groupBy(m.ID).agg(
        F.min(F.col("changed_at").cast("timestamp")).alias("changed_at")).select(m.ID, monday.alias("week"))
    scored = release.score(new.select(m.ID, *m.FEATURE_INPUTS), keep=(m.ID, m.LABEL))
    return ml.accuracy(scored.join(weeks, m.ID), m.LABEL, by=["model", "week"]).withColumnRenamed("test_rows", "passengers")
