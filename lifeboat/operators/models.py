"""Splitting, label indexing, training, scoring and evaluation of binary classifiers.

Models are MLlib pipelines (feature assembler, label indexer, classifier). A
random forest fitted on many rows has one classifier for each tree. The
label indexer orders labels by descending frequency, so a classifier predicts
label *indices*; :func:`score` always decodes them back to the raw labels
before anything is compared with the label column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifeboat.concurrency import run_concurrently

ALGORITHMS = ("decision_tree", "random_forest", "logistic_regression", "naive_bayes")


def split_column(key: str, seed: int, test_fraction: float = 0.2) -> Column:
    """``'test'`` or ``'train'`` from a hash of the seed and the key alone.

    The first 32 bits of ``md5(seed:key)`` as a fraction of 2^32 fall below
    ``test_fraction`` for test rows. The assignment ignores row order,
    partitioning and other rows, so reruns, repartitioning and added rows
    never move a key.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.when(bucket / F.lit(4294967296.0) < F.lit(float(test_fraction)), F.lit("test")).otherwise(F.lit("train"))


def label_index(df: DataFrame, label: str, count_name: str = "count", index_name: str = "label_index") -> DataFrame:
    """One row per non-null label value: its count and its index (0.0 most frequent;
    ties ordered by the value's text, ascending), the order an MLlib label indexer uses."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias(count_name))
    order = Window.orderBy(F.col(count_name).desc(), F.col(label).cast("string").asc())
    return counts.withColumn(index_name, (F.row_number().over(order) - 1).cast("double"))


def complete_rows(df: DataFrame, cols: Sequence[str]) -> Column:
    """True when every column in ``cols`` is non-null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def classifier(algo: str, seed: int):
    """The MLlib estimator of ``algo`` with the settings this library trains with."""
    common = {"featuresCol": "features", "labelCol": "label", "weightCol": "weight"}
    if algo == "decision_tree":
        return DecisionTreeClassifier(maxDepth=5, maxBins=32, impurity="gini", seed=seed, **common)
    if algo == "random_forest":
        return RandomForestClassifier(
            numTrees=20, maxDepth=5, maxBins=32, impurity="gini", featureSubsetStrategy="auto",
            bootstrap=True, subsamplingRate=1.0, seed=seed, **common,
        )
    if algo == "logistic_regression":
        return LogisticRegression(
            maxIter=500, tol=1e-10, regParam=0.0, elasticNetParam=0.0, standardization=True,
            fitIntercept=True, threshold=0.5, **common,
        )
    if algo == "naive_bayes":
        return NaiveBayes(smoothing=1.0, modelType="multinomial", **common)
    raise ValueError(f"unknown algorithm {algo!r}; expected one of {ALGORITHMS}")


# Training rows of one partition, and of one block of equal rows.
PARTITION_ROWS = 1_000_000
MIN_PARTITIONS = 8


@dataclass
class TrainingSet:
    """Training rows of coded features, kept for several fits.

    ``rows`` holds each distinct combination of features and label once, its number of rows as
    ``weight``. Where every row matters by itself, as in the bootstrap samples of a forest,
    ``repeated`` gives them back one by one; ``bootstrapped`` draws the samples of many rows as
    numbers of repeats. All have a placement and order that depend on the values alone, so a
    seeded fit gives the same model however the input was partitioned.
    """

    prep: PipelineModel
    rows: DataFrame
    total: int

    def repeated(self) -> DataFrame:
        """Every training row, with weight 1."""
        block = F.lit(PARTITION_ROWS)
        blocks = self.rows.withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("weight") - 1) / block))))
        size = F.least(block, F.col("weight") - F.col("_block") * block)
        values = [c for c in self.rows.columns if c not in ("features", "weight")]
        placed = blocks.withColumn("_size", size.cast("int")).repartition(
            partitions_for(self.total), *values, "_block").sortWithinPartitions(*values, "_block")
        return placed.select("features", "label", F.explode(F.array_repeat(F.lit(1.0), F.col("_size"))).alias("weight"))

    def bootstrapped(self, seed: int, samples: int) -> DataFrame:
        """The combinations with ``drawn``, how often each of the bootstrap samples holds them.

        A sample takes every row a Poisson(1) number of times, so a combination of n equal rows
        comes a Poisson(n) number of times.
        """

        @F.pandas_udf("array<double>")
        def draws(weight: pd.Series, mark: pd.Series) -> pd.Series:
            return pd.Series([
                np.random.default_rng(m & 0xFFFFFFFFFFFFFFFF).poisson(w, samples).astype(float) for w, m in zip(weight, mark)
            ])

        values = [c for c in self.rows.columns if c not in ("features", "weight")]
        mark = F.xxhash64(F.lit(seed), *values)
        few = self.rows.coalesce(-(-self.rows.count() // PARTITION_ROWS))
        return few.select("features", "label", draws("weight", mark).alias("drawn"))

    def release(self) -> None:
        self.rows.unpersist()


def partitions_for(rows: int) -> int:
    """Number of partitions for so many training rows."""
    return max(MIN_PARTITIONS, -(-rows // PARTITION_ROWS))


def prepare(df: DataFrame, features: Sequence[str], label: str) -> TrainingSet:
    """Count the distinct combinations of coded features and label among complete labelled rows.

    Every fit on the returned set reads these few combinations instead of all rows. Features
    must be codes or other columns with few different values.
    """
    keys = [*features, label]
    counted = df.where(complete_rows(df, keys)).groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    counted = counted.persist(StorageLevel.MEMORY_AND_DISK)
    by_label = counted.groupBy(F.col(label).cast("string").alias("_l")).agg(F.sum("weight"), F.count(F.lit(1))).collect()
    order = [r[0] for r in sorted(by_label, key=lambda r: (-r[1], r[0]))]
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    indexer = StringIndexerModel.from_labels(order, inputCol=label, outputCol="label", handleInvalid="error")
    prep = PipelineModel(stages=[assembler, indexer])
    placed = counted.repartition(partitions_for(sum(r[2] for r in by_label)), *keys).sortWithinPartitions(*keys)
    rows = prep.transform(placed).persist(StorageLevel.MEMORY_AND_DISK)
    rows.count()
    counted.unpersist()
    return TrainingSet(prep, rows, int(sum(r[1] for r in by_label)))


def fit(training: TrainingSet, algo: str, seed: int) -> PipelineModel:
    """Train ``algo`` on the prepared rows; the result scores raw feature rows."""
    if algo != "random_forest":
        models = [classifier(algo, seed).fit(training.rows)]
    elif training.total <= PARTITION_ROWS:
        models = [classifier(algo, seed).fit(training.repeated())]
    else:
        models = grow_trees(training, seed)
    return PipelineModel(stages=[*training.prep.stages, *models])


def grow_trees(training: TrainingSet, seed: int) -> list[RandomForestClassificationModel]:
    """The trees of a random forest as forests of one, each on its own bootstrap sample.

    The samples are weights of the distinct combinations, so the work doesn't grow with the rows.
    """
    forest = classifier("random_forest", seed)
    trees = forest.getNumTrees()
    samples = training.bootstrapped(seed, trees).persist(StorageLevel.MEMORY_AND_DISK)

    def tree(number: int) -> RandomForestClassificationModel:
        sample = samples.select("features", "label", F.col("drawn")[number].alias("weight")).where("weight > 0")
        single = {forest.numTrees: 1, forest.bootstrap: False, forest.featureSubsetStrategy: "sqrt", forest.seed: seed + number}
        return forest.copy(single).fit(sample)

    try:
        return run_concurrently(lambda i=i: tree(i) for i in range(trees))
    finally:
        samples.unpersist()


def fit_all(df: DataFrame, features: Sequence[str], label: str, seed: int, algorithms: Sequence[str] = ALGORITHMS) -> dict[str, PipelineModel]:
    """The models of ``algorithms`` by name, fitted side by side on the same prepared rows of ``df``."""
    training = prepare(df, features, label)
    try:
        return dict(zip(algorithms, run_concurrently((lambda a=a: fit(training, a, seed)) for a in algorithms)))
    finally:
        training.release()


def labels_of(model: PipelineModel) -> list:
    """Raw label values in index order (as strings, as the label indexer stores them)."""
    return list(model.stages[1].labels)


def score(model: PipelineModel, df: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Predict raw labels for every row of ``df``: ``keep`` columns, ``prediction`` (int) and
    ``probability`` (of raw label 1), both null when a feature is null."""
    return score_each({"_model": model}, df, features, keep).select(*keep, "_model.*")


def score_each(models: dict[str, PipelineModel], df: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns and, for every model, a struct of its name with ``prediction`` (int) and
    ``probability`` (of raw label 1), both null when a feature is null.

    Few combinations of codes occur, and a prediction depends on nothing else. So the models score
    each combination once, and the rows look theirs up. ``df`` is read twice. A stream cannot know
    its combinations beforehand; there every row is scored.
    """
    if df.isStreaming:
        return _score_rows(models, df, features, keep)
    codes = [f"_code{i}" for i in range(len(features))]
    known = _score_rows(models, df.select(*features).distinct(), features, features).toDF(*codes, *models)
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(code)) for c, code in zip(features, codes)])
    return df.join(F.broadcast(known), same, "left").select(*keep, *models)


def _score_rows(models: dict[str, PipelineModel], df: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """:func:`score_each` by a projection of ``df``.

    Rows with a missing feature are scored with zeros in its place and then masked, so the job
    never fails on them. A forest of several classifiers gives the mean of their probabilities.
    """
    values = F.array(*[F.coalesce(F.col(c), F.lit(0)).cast("double") for c in features])
    scored = df.select(*keep, complete_rows(df, features).alias("_complete"), array_to_vector(values).alias("_features"))
    for name, model in models.items():
        labels, trees = labels_of(model), model.stages[2:]
        for i, tree in enumerate(trees):
            classes = tree.copy()
            classes.setFeaturesCol("_features").setPredictionCol("_index").setProbabilityCol(f"_chances{i}").setRawPredictionCol("_raw")
            scored = classes.transform(scored).drop("_raw", *["_index"][: len(trees) - 1])
        chances = [vector_to_array(F.col(f"_chances{i}")) for i in range(len(trees))]
        mean = [reduce(add, [c[k] for c in chances]) / len(trees) for k in range(len(labels))]
        if len(trees) > 1:
            # The first of the likeliest labels, as a single classifier has it.
            scored = scored.withColumn("_index", F.array_position(F.array(*mean), F.array_max(F.array(*mean))) - 1)
        raw = F.array(*[F.lit(int(float(v))) for v in labels])
        prediction = F.element_at(raw, F.col("_index").cast("int") + 1).cast("int")
        survived = mean[labels.index("1")] if "1" in labels else F.lit(0.0)
        scored = scored.withColumn(name, F.struct(
            F.when(F.col("_complete"), prediction).alias("prediction"),
            F.when(F.col("_complete"), survived).cast("double").alias("probability"),
        )).drop("_index", *[f"_chances{i}" for i in range(len(trees))])
    return scored.drop("_complete", "_features")


def by_model(scored: DataFrame, models: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The result of :func:`score_each` with one row per row and model: ``keep``, model, prediction, probability."""
    return scored.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(a).alias("model"), F.col(a)["prediction"].alias("prediction"), F.col(a)["probability"].alias("probability"))
        for a in models
    ])))


def accuracy(predictions: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows, correct predictions (a null prediction is wrong) and accuracy, per group of ``by``.

    Accuracy is null when there are no rows.
    """
    aggs = [
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("prediction") == F.col(label)).alias("correct"),
    ]
    g = predictions.groupBy(*by).agg(*aggs) if by else predictions.agg(*aggs)
    return g.withColumn(
        "accuracy", F.when(F.col("test_rows") > 0, F.col("correct") / F.col("test_rows")).cast("double")
    )


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)
