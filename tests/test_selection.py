"""Model selection, upkeep after corrections, and training from raw exports."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from lifeboat.operators import models as ml
from lifeboat.plans import exports, selection, upkeep
from lifeboat.plans import manifest as m
from lifeboat.plans import models as mo
from lifeboat.plans.features import title
from lifeboat.workspace import current_version, output_path, working_table


def test_folds_are_even_and_selection_beats_the_majority(spark, sf01):
    chosen = {r.model: r for r in selection.select_survival_model(spark, sf01, seed=5).collect()}
    people = m.passengers(spark, sf01, columns=[m.LABEL])
    assert set(chosen) == set(ml.ALGORITHMS) and {r.passengers for r in chosen.values()} == {people.count()}
    assert all(r.accuracy >= mo.majority_share(people, m.LABEL) for r in chosen.values())
    (best,) = [r for r in chosen.values() if r.chosen]
    assert (-best.correct, best.model) == min((-r.correct, r.model) for r in chosen.values())
    shares = people.groupBy(selection.fold_column(m.ID, 5, 5).alias("f")).count().collect()
    assert len(shares) == 5 and all(abs(r["count"] / people.count() - 0.2) <= 0.01 for r in shares)


def test_no_passenger_is_predicted_by_a_model_that_saw_them(spark, sf001, tmp_path):
    """Other labels and fares of fold 0 change nothing for fold 0, and something elsewhere."""
    people = m.passengers(spark, sf001, columns=m.FEATURE_INPUTS)
    in_fold = selection.fold_column(m.ID, 1, 2) == 0
    changed = people.withColumn("Survived", F.when(in_fold, 1 - F.col("Survived")).otherwise(F.col("Survived")))
    predicted = []
    for name, frame in (("as_is", people), ("changed", changed)):
        frame.write.parquet(f"{tmp_path}/{name}")
        scored = selection.cross_validated_predictions(spark, f"{tmp_path}/{name}", spark.read.parquet(f"{tmp_path}/{name}"), 1, 2)
        predicted.append({r[m.ID]: (r.fold, [tuple(r[a]) for a in ml.ALGORITHMS]) for r in scored.collect()})
    first, second = predicted
    assert all(second[i] == value for i, value in first.items() if value[0] == 0)
    assert any(second[i] != value for i, value in first.items() if value[0] == 1)


def test_a_fold_is_read_without_the_others(spark):
    people = spark.range(100).select(F.col("id").alias(m.ID), selection.fold_column("id", 1, 5).alias("fold"))
    with working_table(people, by=["fold"]) as dealt:
        assert dealt.columns == people.columns and sorted(dealt.collect()) == sorted(people.collect())
        files = dealt.where("fold = 3").select("_metadata.file_path").distinct().collect()
        assert files and all("/fold=3/" in f.file_path for f in files)


def test_titles_are_looked_for_once(spark, tmp_path):
    """Made-up names: the stored passengers keep the title, and finding it again changes nothing."""
    names = ["Dale, Mrs. Ann (Eve St. John)", "No Title", "", "Ito, Mlle. B.", "é. Dr. X"]
    spark.createDataFrame([(i, n) for i, n in enumerate(names * 2)], "PassengerId long, Name string").write.parquet(f"{tmp_path}/manifest.parquet")
    with m.stored_passengers(spark, str(tmp_path), ["Name"]) as stored:
        rows = stored.select(m.ID, "Name", title().alias("again")).orderBy(m.ID).collect()
    assert [r.Name for r in rows] == ["Mrs.", "", "", "Mlle.", "Dr."] * 2 and all(r.again == r.Name for r in rows)


def test_submission_file_holds_every_passenger_once(spark, sf001):
    for _ in range(2):
        rows = {r.PassengerId: r.Survived for r in selection.competition_submission(spark, sf001).collect()}
    with open(output_path(spark, sf001, "tables", "submission") + "/submission.csv") as file:
        header, *lines = csv.reader(file)
    assert header == ["PassengerId", "Survived"] and {int(a): int(b) for a, b in lines} == rows and len(lines) == len(rows)
    assert set(rows) == {r[0] for r in mo.unlabelled_passengers(spark, sf001).select(m.ID).collect()}


@pytest.mark.parametrize("algo", ml.ALGORITHMS)
def test_models_do_not_depend_on_partitioning(spark, sf001, algo):
    features = spark.createDataFrame(mo.build_feature_table(spark, sf001).collect())
    scored = []
    for parts in (1, 4, 16):
        model = ml.fit_all(features.repartition(parts), m.FEATURES, m.LABEL, 9, [algo])[algo]
        scored.append(sorted(ml.score(model, features, m.FEATURES, [m.ID]).collect()))
    assert scored[0] == scored[1] == scored[2]


def test_error_report_adds_up_and_ranks_survivors(spark, sf001):
    scored = mo.evaluate(spark, sf001, 4).where("model = 'naive_bayes'").collect()
    report = {(r.feature, r.code): r for r in mo.model_error_report(spark, sf001, 4).where("model = 'naive_bayes'").collect()}
    groups = {("all", None): scored} | {("Sex", code): [r for r in scored if r.features.Sex == code] for code in (0, 1)}
    for key, rows in groups.items():
        got = report[key]
        survivors = [r.probability for r in rows if r.probability is not None and r.Survived == 1]
        others = [r.probability for r in rows if r.probability is not None and r.Survived == 0]
        wins = sum((a > b) + (a == b) / 2 for a in survivors for b in others)
        assert got.passengers == len(rows) and got.unscored == sum(r.prediction is None for r in rows)
        assert got.true_positives == sum(r.prediction == 1 == r.Survived for r in rows)
        assert got.auc == (pytest.approx(wins / len(survivors) / len(others)) if survivors and others else None)


def test_refresh_publishes_everything_together(spark, sf001, monkeypatch):
    path = mo.releases(spark, sf001, "corrected")
    result = upkeep.refresh_after_corrections(spark, sf001)
    version = current_version(spark, path)
    rows = result.collect()
    assert all(r.changed == (r.prediction_before != r.prediction_after) for r in rows)
    before = {(r[m.ID], r.model): (r.prediction_before, r.probability_before) for r in rows}
    assert before == {(r[m.ID], r.model): (r.prediction, r.probability) for r in mo.score_unlabelled(spark, sf001).collect()}

    def stop(*_):
        raise RuntimeError("stopped before publishing")

    monkeypatch.setattr(upkeep, "publish", stop)
    with pytest.raises(RuntimeError):
        upkeep.refresh_after_corrections(spark, sf001)
    assert current_version(spark, path) == version
    assert spark.read.parquet(f"{version}/predictions").count() == len(rows)
    assert set(mo.load_release(spark, version).models) == set(ml.ALGORITHMS)


def test_monitoring_without_and_with_new_passengers(spark, tmp_path, sf001):
    """Made-up feed: one new passenger written on a Sunday and again on the Monday after, UTC."""
    m.manifest(spark, sf001).write.parquet(f"{tmp_path}/manifest.parquet")
    feed = m.read_table(spark, sf001, "manifest_changes").where("op = 'upsert' AND Survived IS NOT NULL").limit(1)
    new = [feed.withColumn("PassengerId", F.lit(-5).cast("long")).withColumn("change_id", F.lit(i).cast("long"))
           .withColumn("changed_at", F.lit(at).cast("timestamp")) for i, at in ((1, "2026-05-10T23:59:59Z"), (2, "2026-05-11T00:00:00Z"))]
    new[0].unionByName(new[1]).write.parquet(f"{tmp_path}/manifest_changes.parquet")
    rows = upkeep.monitor_model_accuracy(spark, str(tmp_path)).collect()
    assert sorted(r.model for r in rows) == sorted(ml.ALGORITHMS)
    assert {(str(r.week), r.passengers) for r in rows} == {("2026-05-04", 1)}


def test_training_from_exports_ignores_repeated_and_reordered_lines(spark, sf01, tmp_path):
    first = exports.train_from_exports(spark, sf01, seed=3).collect()
    lines = m.read_table(spark, sf01, "manifest_lines")
    # Made-up second delivery: every line sent again in one more file, all lines in reverse order.
    again = lines.unionByName(lines.withColumn("file_name", F.concat(F.lit("again_"), "file_name")).withColumn("line_id", -F.col("line_id")))
    again.withColumn("line_no", 1_000_000 - F.col("line_no")).write.parquet(f"{tmp_path}/manifest_lines.parquet")
    second = exports.train_from_exports(spark, str(tmp_path), seed=3, schema="second_delivery").collect()
    assert sorted(first) == sorted(second) and len(first) == 4
    stored = spark.table("second_delivery.manifest")
    assert stored.count() == stored.select(m.ID).distinct().count() == first[0].passengers
    assert spark.table("second_delivery.features").count() == first[0].passengers


def test_rows_that_conflict_are_set_aside(spark):
    def row(pid, name="Dale, Mrs. Ann", port="S"):
        return (pid, 1, 1, name, "female", 30.0, 0, 0, "t", 7.0, None, port)

    # Made-up rows: a repeated one, two that differ, one without an id, one without a known port.
    rows = [row(1), row(1), row(2), row(2, port="C"), row(None), row(3, port="X"), row(3, port="X")]
    clean, aside = exports.split_clean(spark.createDataFrame(rows, m.SCHEMA))
    assert [r.PassengerId for r in clean.collect()] == [1]
    assert spark_rows(aside) == spark_rows(spark.createDataFrame(
        [(2, "conflicting_rows", 2), (None, "missing_id", 1), (3, "port", 1)], "PassengerId long, reason string, rows long"))


def test_jobs_at_the_same_time_leave_each_other_alone(spark, sf001):
    from lifeboat.concurrency import run_concurrently
    from lifeboat.plans import features, run
    from lifeboat.streaming import jobs as streaming

    jobs = [features.build_feature_table, mo.assemble_features, mo.naive_bayes_model, mo.naive_bayes_predictions,
            mo.train_logistic_regression, mo.train_decision_tree, mo.train_random_forest, mo.compare_models,
            mo.score_unlabelled, features.feature_survival_rates, run.end_to_end_survival_run, streaming.stream_score_unlabelled]
    frames = run_concurrently([lambda j=j: j(spark, sf001) for j in jobs], max_jobs=12)
    together = [spark_rows(f) for f in frames]
    assert together[:10] == [spark_rows(j(spark, sf001)) for j in jobs[:10]]
    # Results stay readable after every job has run again.
    assert [spark_rows(f) for f in frames] == together and os.path.isdir(output_path(spark, sf001, "models", "all"))
