"""Choosing the survival model by cross-validation, and predicting with the chosen one."""

from __future__ import annotations

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifeboat.concurrency import run_concurrently
from lifeboat.operators import models as ml
from lifeboat.plans import manifest as m
from lifeboat.plans.features import encode_passengers, fit_feature_statistics, write_feature_table
from lifeboat.plans.models import KEEP, Release, publish_release, releases, unlabelled_passengers
from lifeboat.workspace import new_version, output_path, working_table, write_single_csv, write_table

FOLDS = 5


def fold_column(key: str, seed: int, folds: int) -> Column:
    """Fold 0 to ``folds - 1`` of a passenger, from a hash of the seed and the key alone."""
    digest = F.md5(F.concat(F.lit(f"fold:{seed}:"), F.col(key).cast("string")))
    return F.floor(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") * F.lit(folds) / F.lit(4294967296.0)).cast("int")


def cross_validated_predictions(spark: SparkSession, data_dir: str, passengers: DataFrame, seed: int, folds: int = FOLDS) -> DataFrame:
    """Every passenger's fold and the four models' predictions, each made without that fold's passengers.

    Per fold, feature statistics and models are fitted on the other folds' passengers only. The
    folds' jobs run side by side, each on the stored rows of its folds. Returns the written table
    with the id, label, ``fold`` and a struct per model.
    """
    with ExitStack() as fitted:
        dealt = fitted.enter_context(working_table(passengers.withColumn("fold", fold_column(m.ID, seed, folds)), by=["fold"]))

        def fold(number: int):
            def task() -> DataFrame:
                others = dealt.where(F.col("fold") != number)
                stats = fitted.enter_context(working_table(fit_feature_statistics(others).coalesce(1)))
                models = ml.fit_all(encode_passengers(others, stats), m.FEATURES, m.LABEL, seed)
                held_out = encode_passengers(dealt.where(F.col("fold") == number), stats)
                return ml.score_each(models, held_out, m.FEATURES, KEEP).withColumn("fold", F.lit(number))

            return task

        scored = run_concurrently(fold(i) for i in range(folds))
        path = output_path(spark, data_dir, "tables", f"cross_validation-{seed}-{folds}")
        return write_table(reduce(DataFrame.unionByName, scored), path)


def choose_model(spark: SparkSession, data_dir: str, seed: int, folds: int = FOLDS) -> tuple[DataFrame, Release, DataFrame]:
    """Cross-validate the four models, fit the best one on every passenger and save it with its statistics.

    Returns the written comparison, the release with the chosen model alone, and the labelled features.
    """
    with m.stored_passengers(spark, data_dir, m.FEATURE_INPUTS) as passengers:
        predictions = cross_validated_predictions(spark, data_dir, passengers, seed, folds)
        stats, features = write_feature_table(spark, data_dir, passengers)
    right = [F.count_if(F.col(a)["prediction"] == F.col(m.LABEL)) for a in ml.ALGORITHMS]
    counted = predictions.agg(F.count(F.lit(1)).alias("passengers"), F.array(*[
        F.struct(F.lit(a).alias("model"), r.alias("correct")) for a, r in zip(ml.ALGORITHMS, right)]).alias("_models"))
    best_first = Window.orderBy(F.col("correct").desc(), "model")
    compared = counted.select("passengers", F.inline("_models")).select(
        "model", "passengers", "correct", F.try_divide(F.col("correct"), F.col("passengers")).alias("accuracy"),
        (F.row_number().over(best_first) == 1).alias("chosen"),
    )
    compared = write_table(compared.coalesce(1), output_path(spark, data_dir, "tables", f"model_selection-{seed}-{folds}"))
    chosen = compared.where("chosen").first()["model"]
    release = Release(stats, ml.fit_all(features, m.FEATURES, m.LABEL, seed, [chosen]))
    publish_release(spark, releases(spark, data_dir, f"selected-{seed}-{folds}"), release)
    return compared, release, features


def select_survival_model(spark: SparkSession, data_dir: str, seed: int = m.DEFAULT_SEED, folds: int = FOLDS) -> DataFrame:
    """Cross-validated accuracy of the four models; the best one (ties: first by name) is fitted on all
    passengers and saved with its feature statistics, ready for scoring."""
    return choose_model(spark, data_dir, seed, folds)[0]


def competition_submission(spark: SparkSession, data_dir: str, seed: int = m.DEFAULT_SEED) -> DataFrame:
    """Predicted survival of every unlabelled passenger by the model that cross-validation chooses,
    also written as one CSV file, ``submission/submission.csv`` among the tables.

    A missing feature code is taken to be the feature's most frequent one among labelled passengers,
    so the prediction rests on the other features and is never null.
    """
    _, release, features = choose_model(spark, data_dir, seed)
    usual = features.agg(*[F.mode(c).alias(c) for c in m.FEATURES]).first()
    coded = encode_passengers(unlabelled_passengers(spark, data_dir), release.statistics, label=False)
    filled = coded.fillna({c: usual[c] for c in m.FEATURES if usual[c] is not None})
    (model,) = release.models.values()
    predicted = ml.score(model, filled, m.FEATURES, [m.ID]).select(m.ID, F.col("prediction").alias(m.LABEL))
    folder = output_path(spark, data_dir, "tables", "submission")
    written = write_table(predicted, folder)
    write_single_csv(written, new_version(f"{folder}/csv"), f"{folder}/submission.csv")
    return written
