"""Split, label index, naive Bayes, logistic regression and model comparison."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duck_rows, spark_rows
from lifeboat.operators import models as ml
from lifeboat.plans import manifest as m
from lifeboat.plans import models as mo
from lifeboat.plans import sql

CASES = [
    (mo.train_test_split, sql.TRAIN_TEST_SPLIT),
    (mo.label_index, sql.LABEL_INDEX),
    (mo.assemble_features, sql.ASSEMBLE_FEATURES),
    (mo.naive_bayes_model, sql.NAIVE_BAYES_MODEL),
    (mo.naive_bayes_predictions, sql.NAIVE_BAYES_PREDICTIONS),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[x[0].__name__ for x in CASES])
def test_job_matches_reference_sql(spark, sf01, job, reference):
    assert spark_rows(job(spark, sf01)) == duck_rows(sf01, reference)


def test_split_share_and_stability(spark, sf01):
    split = mo.train_test_split(spark, sf01, seed=7)
    n = split.count()
    test = split.where("split = 'test'").count()
    assert n >= 10_000 and abs(test / n - 0.2) <= 0.01
    p = m.passengers(spark, sf01)
    again = p.repartition(3).select(m.ID, ml.split_column(m.ID, 7).alias("split"))
    assert split.exceptAll(again).count() == 0 and again.exceptAll(split).count() == 0
    other_seed = mo.train_test_split(spark, sf01, seed=8)
    assert split.exceptAll(other_seed).count() > 0


def test_split_ignores_other_rows(spark):
    small = spark.createDataFrame([(i,) for i in range(100)], "PassengerId long")
    big = spark.createDataFrame([(i,) for i in range(1000)], "PassengerId long")
    a = small.select("PassengerId", ml.split_column("PassengerId", 3).alias("s"))
    b = big.select("PassengerId", ml.split_column("PassengerId", 3).alias("s")).where("PassengerId < 100")
    assert sorted(a.collect()) == sorted(b.collect())


def test_label_index_matches_string_indexer(spark, sf01):
    from pyspark.ml.feature import StringIndexer

    p = m.passengers(spark, sf01)
    ours = [str(r.Survived) for r in mo.label_index(spark, sf01).orderBy("label_index").collect()]
    fitted = StringIndexer(inputCol="Survived", outputCol="i", stringOrderType="frequencyDesc").fit(p)
    assert ours == list(fitted.labels)


def _newton_logistic(x, y, iterations=50):
    x1 = np.hstack([np.ones((x.shape[0], 1)), x])
    beta = np.zeros(x1.shape[1])
    for _ in range(iterations):
        p = 1 / (1 + np.exp(-x1 @ beta))
        grad = x1.T @ (y - p)
        hess = x1.T @ (x1 * (p * (1 - p))[:, None])
        beta = beta + np.linalg.solve(hess, grad)
    return beta


def test_logistic_regression_matches_newton_solution(spark, sf01):
    from lifeboat.plans.features import encode_passengers, fit_feature_statistics

    p = m.passengers(spark, sf01)
    f = encode_passengers(p, fit_feature_statistics(p))
    rows = f.where(ml.complete_rows(f, m.FEATURES)).select(*m.FEATURES, m.LABEL).toPandas()
    beta = _newton_logistic(rows[m.FEATURES].to_numpy(float), rows[m.LABEL].to_numpy(float))
    got = {r.term: r.coefficient for r in mo.train_logistic_regression(spark, sf01).collect()}
    expected = dict(zip(["intercept", *m.FEATURES], beta))
    for term, value in expected.items():
        assert abs(got[term] - value) <= max(1e-3 * abs(value), 1e-4), term


def test_compare_models_beats_majority_and_scores_each_model(spark, sf01):
    result = {r.model: r for r in mo.compare_models(spark, sf01, seed=11).collect()}
    assert set(result) == set(ml.ALGORITHMS)
    rows = {r.test_rows for r in result.values()}
    assert len(rows) == 1
    p = mo.split_passengers(m.passengers(spark, sf01), 11).where("split = 'test'")
    assert rows == {p.count()}
    share = mo.majority_share(p, m.LABEL)
    for r in result.values():
        assert r.accuracy >= share and r.accuracy == r.correct / r.test_rows


def test_predictions_are_decoded_when_label_one_is_the_majority(spark):
    # Made-up rows where survivors are the majority, so index 0 means label 1.
    rows = []
    for i in range(400):
        sex = i % 2
        survived = 1 if (sex == 1 or i % 5 == 0) else 0
        rows.append((i, survived, 1 + i % 3, 1 + sex, sex, 2, 2, 3, 1 - (i % 2)))
    df = spark.createDataFrame(rows, "PassengerId long, Survived int, Pclass int, Title int, Sex int, Age int, Fare int, Embarked int, BeingAlone int")
    training = ml.prepare(df, m.FEATURES, m.LABEL)
    assert ml.labels_of(ml.fit(training, "decision_tree", 1))[0] == "1"
    for algo in ml.ALGORITHMS:
        model = ml.fit(training, algo, 1)
        scored = ml.score(model, df, m.FEATURES, [m.ID, m.LABEL])
        acc = ml.accuracy(scored, m.LABEL).collect()[0].accuracy
        assert acc >= 0.6, algo
    training.release()


def test_forest_on_very_many_rows(spark, sf001):
    """Every passenger counted 100 million times: only counts can be trained on, and they give the same forest but for chance."""
    features = spark.createDataFrame(mo.build_feature_table(spark, sf001).collect())
    training = ml.prepare(features, m.FEATURES, m.LABEL)
    many = replace(training, rows=training.rows.withColumn("weight", F.col("weight") * 1e8), total=training.total * 10**8)
    few, drawn, again = (ml.fit(t, "random_forest", 1) for t in (training, many, many))
    assert len(drawn.stages[2:]) == 20
    # Counts of n equal rows are spread as n draws are.
    draws = [(r.weight, n) for r in many.bootstrapped(1, 20).join(many.rows, ["features", "label"]).collect() for n in r.drawn]
    assert 0.7 < sum((n - w) ** 2 / w for w, n in draws) / len(draws) < 1.3
    scored = [{r[m.ID]: r for r in ml.score(f, features, m.FEATURES, [m.ID]).collect()} for f in (few, drawn, again)]
    assert scored[1] == scored[2] and len(scored[0]) == features.count()
    known = [i for i, r in scored[0].items() if r.probability is not None]
    assert all(scored[1][i].prediction == (scored[1][i].probability > 0.5) for i in known if scored[1][i].probability != 0.5)
    assert sum(abs(scored[0][i].probability - scored[1][i].probability) for i in known) / len(known) < 0.1
    training.release()


def test_accuracy_counts_missing_predictions_as_wrong(spark):
    rows = [(1, 1, 1), (2, 0, None), (3, 0, 1), (4, 1, 1)]
    df = spark.createDataFrame(rows, "PassengerId long, Survived int, prediction int")
    r = ml.accuracy(df, m.LABEL).collect()[0]
    assert (r.test_rows, r.correct, r.accuracy) == (4, 2, 0.5)
    empty = ml.accuracy(df.limit(0), m.LABEL).collect()[0]
    assert empty.test_rows == 0 and empty.accuracy is None


def test_each_model_is_scored_on_its_own_predictions(spark, sf01):
    from lifeboat.plans.run import end_to_end_survival_run

    compared = {r.model: r for r in mo.compare_models(spark, sf01, seed=3).collect()}
    for algo, job in (("decision_tree", mo.train_decision_tree), ("random_forest", mo.train_random_forest)):
        preds = job(spark, sf01, seed=3)
        own = ml.accuracy(preds, m.LABEL).collect()[0]
        assert (own.test_rows, own.correct) == (compared[algo].test_rows, compared[algo].correct), algo
    run = {r.model: r for r in end_to_end_survival_run(spark, sf01, seed=3).collect()}
    assert {k: (v.test_rows, v.correct) for k, v in run.items()} == {k: (v.test_rows, v.correct) for k, v in compared.items()}


def test_training_follows_the_manifest(spark, sf001, tmp_path):
    """Made-up second manifest: the same passengers with every label flipped."""
    from lifeboat.plans import models

    manifest = spark.read.parquet(f"{sf001}/manifest.parquet")
    weights = []
    for label in ("Survived", "1 - Survived"):
        manifest.selectExpr("PassengerId", f"{label} AS Survived", *manifest.columns[2:]).write.mode("overwrite").parquet(f"{tmp_path}/manifest.parquet")
        rows = models.train_logistic_regression(spark, str(tmp_path)).collect()
        weights.append({r.term: r.coefficient for r in rows})
    assert all(abs(weights[0][t] + weights[1][t]) < 1e-3 for t in weights[0])


def test_approximate_counts_include_the_empty_string(spark):
    from lifeboat.operators.profile import distinct_counts

    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "x string")
    assert distinct_counts(df, approx=True).first().distinct_values == 3
