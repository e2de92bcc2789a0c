"""Survival models: split, train, score and compare the four classifiers.

Models see the seven integer features as plain numbers. Jobs that evaluate
fit the feature statistics on the training passengers only and apply them to
both splits; jobs that score new passengers train on the whole manifest.
Fitted models are saved with their feature statistics under the workspace.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifeboat.concurrency import run_concurrently
from lifeboat.operators import models as ml
from lifeboat.plans import manifest as m
from lifeboat.plans.features import build_feature_table, encode_passengers, fit_feature_statistics, write_feature_table
from lifeboat.workspace import current_version, new_version, output_path, publish, write_table

KEEP = [m.ID, m.LABEL]


def _model_dir(spark: SparkSession, data_dir: str, scope: str, algo: str) -> str:
    return output_path(spark, data_dir, "models", f"{scope}/{algo}")


def split_passengers(passengers: DataFrame, seed: int) -> DataFrame:
    """Passengers with their ``split`` ('train' or 'test')."""
    return passengers.withColumn("split", ml.split_column(m.ID, seed))


def train_test_split(spark: SparkSession, data_dir: str, seed: int = m.DEFAULT_SEED) -> DataFrame:
    """Each passenger's split: about 20% 'test', a function of the seed and the id only."""
    return m.passengers(spark, data_dir, columns=[]).select(m.ID, ml.split_column(m.ID, seed).alias("split"))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label values with passenger counts and the index a classifier predicts for them."""
    return ml.label_index(m.passengers(spark, data_dir, columns=[m.LABEL]), m.LABEL, count_name="passengers").select(
        m.LABEL, "passengers", "label_index"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passenger with complete features: the label and the ordered feature codes as one array."""
    f = build_feature_table(spark, data_dir)
    return f.where(ml.complete_rows(f, m.FEATURES)).select(
        m.ID, m.LABEL, F.array(*[F.col(c) for c in m.FEATURES]).alias("features")
    )


@dataclass
class Release:
    """Feature statistics and the models fitted on features made with them."""

    statistics: DataFrame
    models: dict[str, PipelineModel]

    def score(self, passengers: DataFrame, keep=(m.ID,)) -> DataFrame:
        """Code ``passengers`` and predict with every model: ``keep``, model, prediction, probability."""
        coded = encode_passengers(passengers, self.statistics, label=m.LABEL in keep)
        return ml.by_model(ml.score_each(self.models, coded, m.FEATURES, keep), list(self.models), keep)


def releases(spark: SparkSession, data_dir: str, scope: str) -> str:
    """Where the versions of one kind of release lie: statistics and models saved together."""
    return output_path(spark, data_dir, "models", scope)


def save_release(spark: SparkSession, version: str, release: Release) -> None:
    """Write a release into an unpublished version: ``feature_statistics`` and one folder for each model."""
    run_concurrently(
        [lambda: release.statistics.write.parquet(f"{version}/feature_statistics")]
        + [lambda a=a: ml.save(release.models[a], f"{version}/{a}") for a in release.models]
    )


def load_release(spark: SparkSession, version: str, algorithms=ml.ALGORITHMS) -> Release:
    """The release saved in ``version``."""
    return Release(spark.read.parquet(f"{version}/feature_statistics"), {a: PipelineModel.load(f"{version}/{a}") for a in algorithms})


def publish_release(spark: SparkSession, path: str, release: Release) -> None:
    """Save a release as the current version of ``path``."""
    version = new_version(path)
    save_release(spark, version, release)
    publish(spark, version)


def evaluate(spark: SparkSession, data_dir: str, seed: int, passengers: DataFrame | None = None, algorithms=ml.ALGORITHMS) -> DataFrame:
    """Predictions of models fitted on the training split for the test passengers, as a written table.

    The statistics are fitted on training passengers only. ``passengers`` is a written table; by
    default one is made from the manifest. Columns: id, label, model, prediction, probability, and
    the coded features. The models are saved with their statistics.
    """
    if passengers is None:
        with m.stored_passengers(spark, data_dir, m.FEATURE_INPUTS) as stored:
            return evaluate(spark, data_dir, seed, stored, algorithms)
    split = split_passengers(passengers, seed)
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    scope = f"split-{seed}"
    stats = write_table(fit_feature_statistics(train).coalesce(1), output_path(spark, data_dir, "tables", f"{scope}/feature_statistics"))
    models = ml.fit_all(encode_passengers(train, stats), m.FEATURES, m.LABEL, seed, algorithms)
    publish_release(spark, releases(spark, data_dir, f"{scope}/{'-'.join(algorithms)}"), Release(stats, models))
    coded = encode_passengers(test, stats).select(m.ID, m.LABEL, F.struct(*m.FEATURES).alias("features"), *m.FEATURES)
    keep = [*KEEP, "features"]
    scored = ml.by_model(ml.score_each(models, coded, m.FEATURES, keep), algorithms, keep)
    return write_table(scored, output_path(spark, data_dir, "tables", f"{scope}/{'-'.join(algorithms)}_test_predictions"))


def train_decision_tree(spark: SparkSession, data_dir: str, seed: int = m.DEFAULT_SEED) -> DataFrame:
    """Decision tree (Gini, depth 5, 32 bins) trained on the training split; predictions for test passengers."""
    return evaluate(spark, data_dir, seed, algorithms=("decision_tree",)).select(*KEEP, "prediction")


def train_random_forest(spark: SparkSession, data_dir: str, seed: int = m.DEFAULT_SEED) -> DataFrame:
    """Random forest (20 bootstrapped Gini trees, depth 5, sqrt feature subsets) on the training split;
    predictions for test passengers."""
    return evaluate(spark, data_dir, seed, algorithms=("random_forest",)).select(*KEEP, "prediction")


def evaluate_models(spark: SparkSession, data_dir: str, seed: int, passengers: DataFrame | None = None) -> DataFrame:
    """Train the four models on one split of ``passengers`` (default: the manifest) and write
    their test accuracy; see :func:`compare_models`."""
    counted = ml.accuracy(evaluate(spark, data_dir, seed, passengers), m.LABEL, by=["model"])
    # Every model has its row, also without test passengers.
    names = spark.createDataFrame([(a,) for a in ml.ALGORITHMS], "model string").coalesce(1)
    none = F.lit(0).cast("long")
    result = names.join(counted, "model", "left").select(
        "model", F.coalesce("test_rows", none).alias("test_rows"), F.coalesce("correct", none).alias("correct"), "accuracy")
    return write_table(result.coalesce(1), output_path(spark, data_dir, "tables", f"split-{seed}/model_accuracy"))


def compare_models(spark: SparkSession, data_dir: str, seed: int = m.DEFAULT_SEED) -> DataFrame:
    """Test accuracy of each of the four models, each trained on the same training split.

    The training rows are prepared and kept once for all four fits; the models are saved;
    the accuracy table is written. One pass over the test passengers evaluates all four.
    """
    return evaluate_models(spark, data_dir, seed)


def model_error_report(spark: SparkSession, data_dir: str, seed: int = m.DEFAULT_SEED) -> DataFrame:
    """Where each model errs, and in which direction, among the test passengers: all of them (feature
    ``all``) and those with each code of each feature, null being a code too.

    A model's probability depends on the codes alone, so passengers are counted per combination of
    codes first; the groups and their AUC are worked out from these counts.
    """
    scored = evaluate(spark, data_dir, seed).select("model", "features.*", m.LABEL, "prediction", "probability")
    counted = scored.groupBy(*scored.columns).agg(F.count(F.lit(1)).alias("_rows"))
    codes = [F.struct(F.lit("all").alias("feature"), F.lit(None).cast("int").alias("code"))]
    codes += [F.struct(F.lit(c).alias("feature"), F.col(c).cast("int").alias("code")) for c in m.FEATURES]
    group = ["model", "feature", "code"]
    survived, predicted = F.col(m.LABEL) == 1, F.col("prediction") == 1
    rows = lambda condition: F.sum(F.when(condition, F.col("_rows")).otherwise(0))
    outcomes = {"true_positives": predicted & survived, "false_positives": predicted & ~survived,
                "true_negatives": ~predicted & ~survived, "false_negatives": ~predicted & survived,
                "unscored": F.col("prediction").isNull()}
    levels = counted.withColumn("_group", F.explode(F.array(*codes))).select("*", "_group.*").groupBy(*group, "probability").agg(
        F.sum("_rows").alias("passengers"), *[rows(condition).alias(name) for name, condition in outcomes.items()])
    positives, negatives = F.col("true_positives") + F.col("false_negatives"), F.col("true_negatives") + F.col("false_positives")
    lower = Window.partitionBy(*group).orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum(negatives).over(lower), F.lit(0))
    report = levels.withColumn("_ranked", positives * (below + negatives / 2)).groupBy(*group).agg(
        *[F.sum(c).alias(c) for c in ("passengers", *outcomes)], F.sum("_ranked").alias("_ranked"))
    return report.select(
        *group, "passengers", *outcomes,
        F.try_divide(F.col("true_positives"), F.col("true_positives") + F.col("false_positives")).alias("precision"),
        F.try_divide(F.col("true_positives"), positives).alias("recall"),
        F.try_divide(F.col("_ranked"), positives.cast("double") * negatives).alias("auc"),
    )


def whole_manifest_model(spark: SparkSession, data_dir: str, algo: str, features: DataFrame | None = None) -> PipelineModel:
    """The model of ``algo`` trained on the whole manifest as it is now, and saved."""
    features = features if features is not None else build_feature_table(spark, data_dir)
    model = ml.fit_all(features, m.FEATURES, m.LABEL, m.DEFAULT_SEED, [algo])[algo]
    version = new_version(releases(spark, data_dir, f"all-{algo}"))
    ml.save(model, f"{version}/{algo}")
    publish(spark, version)
    return model


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log priors and log feature weights of the naive Bayes model fitted on all passengers.

    Classes are the raw label values. The parameters come from the fitted (and
    saved) MLlib model: two classes by seven features.
    """
    model = whole_manifest_model(spark, data_dir, "naive_bayes")
    nb = model.stages[2]
    labels = ml.labels_of(model)
    pi, theta = nb.pi.toArray(), nb.theta.toArray()
    rows = [
        (int(float(labels[c])), feature, float(pi[c]), float(theta[c][j]))
        for c in range(len(labels))
        for j, feature in enumerate(m.FEATURES)
    ]
    return spark.createDataFrame(rows, "Survived int, feature string, log_prior double, log_weight double")


def naive_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes prediction and probability of survival for every labelled passenger."""
    features = build_feature_table(spark, data_dir)
    model = whole_manifest_model(spark, data_dir, "naive_bayes", features)
    return ml.score(model, features, m.FEATURES, KEEP)


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of the unregularised logistic regression of survival on the features.

    Coefficients are on the original feature scale and for raw label 1: when
    label 1 is the more frequent one (index 0), MLlib's signs are flipped.
    """
    model = whole_manifest_model(spark, data_dir, "logistic_regression")
    lr = model.stages[2]
    labels = ml.labels_of(model)
    sign = 1.0 if len(labels) > 1 and labels[1] == "1" else -1.0
    rows = [("intercept", sign * float(lr.intercept))]
    rows += [(f, sign * float(c)) for f, c in zip(m.FEATURES, lr.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def manifest_release(spark: SparkSession, data_dir: str, trained: Callable[[], tuple[DataFrame, DataFrame]] | None = None) -> Release:
    """The four models fitted on the whole manifest, with their feature statistics.

    A release saved for the manifest's present files is loaded; otherwise the models are fitted
    and saved. ``trained`` gives written statistics and the labelled features made with them.
    """
    path = releases(spark, data_dir, f"all/{m.fingerprint(spark, data_dir)}")
    saved = current_version(spark, path)
    if saved:
        return load_release(spark, saved)
    stats, features = trained() if trained else write_feature_table(spark, data_dir)
    release = Release(stats, ml.fit_all(features, m.FEATURES, m.LABEL, m.DEFAULT_SEED))
    publish_release(spark, path, release)
    return release


def unlabelled_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unlabelled passengers with the columns that features need."""
    return m.passengers(spark, data_dir, "manifest_unlabelled", columns=m.UNLABELLED_FEATURE_INPUTS)


def score_unlabelled(spark: SparkSession, data_dir: str, trained: Callable[[], tuple[DataFrame, DataFrame]] | None = None) -> DataFrame:
    """Predictions of all four whole-manifest models for every unlabelled passenger.

    Models come from :func:`manifest_release`. The predictions become the current version of their table.
    """
    release = manifest_release(spark, data_dir, trained)
    return write_table(release.score(unlabelled_passengers(spark, data_dir)), output_path(spark, data_dir, "tables", "unlabelled_predictions"))


def majority_share(df: DataFrame, label: str) -> float:
    """Share of the most frequent label value (the accuracy of always guessing it)."""
    counts = [r["count"] for r in df.groupBy(label).count().collect()]
    total = sum(counts)
    return max(counts) / total if total else math.nan
