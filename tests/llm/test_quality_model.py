import numpy as np
from lifeboat.llm import quality_model
from lifeboat.llm.quality_model import dual_descent, indicators, judge_documents, train_quality_model
from lifeboat.llm.text import fold_of
from pyspark.sql import functions as F


def held_out():
    return fold_of(F.col("doc_id"), 5) == 0


def test_held_out_accuracy(spark, documents, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = judge_documents(documents, labels, held_out())
    assert rows.count() == documents.count() and rows.where("score < 0 or score > 1 or score is null").isEmpty()
    held = rows.where("held_out").join(labels, "doc_id").toPandas()
    assert held.predicted[held.quality == 1].mean() > 0.97
    assert held.predicted[held.quality == 0].mean() < 0.25


def test_indicators_cover_whole_texts(monkeypatch):
    seen = np.zeros(quality_model.BINS, bool)
    text = " ".join(f"é{i // 2}x" for i in range(90)) + "   " + "long" * 20 + "\n" + "long" * 20
    whole = indicators(text, seen)
    assert quality_model._word_pairs(text.encode()) == (91, 46)
    for size in (1, 5, 12, 100):
        monkeypatch.setattr(quality_model, "PART_BYTES", size)
        assert quality_model._word_pairs(text.encode()) == (91, 46)
        assert np.array_equal(whole, indicators(text, seen)) and not seen.any()
    assert len(indicators(None, seen)) == len(indicators("a", seen)) == 0


def test_descent_reaches_the_optimum():
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.normal(size=(60, 2)), np.ones(60)])
    y = np.where(x[:, 0] + 0.5 * x[:, 1] + rng.normal(scale=0.3, size=60) > 0, 1, -1)
    weights = sum(dual_descent([(np.arange(3), row) for row in x], y, 3) for _ in range(1))
    loss = lambda w: 0.5 * w @ w + np.maximum(0, 1 - y * (x @ w)).sum()
    assert all(loss(weights) <= loss(weights + d) + 0.05 for d in rng.normal(scale=0.1, size=(200, 3)))


def test_odd_rows(make_docs, spark):
    docs = make_docs([None, "", "a", "x " * 100000, (None, "b", None, None), (None, "b", None, None)]).selectExpr("*", "1 AS quality", "2 AS score")
    none = spark.createDataFrame([], "doc_id long, quality int")
    one = spark.createDataFrame([(1, 1), (2, None), (None, 0), (77, 0)], "doc_id long, quality int")
    for labels in (none, one):
        assert judge_documents(docs, labels, held_out()).count() == 6
    assert judge_documents(make_docs([]), one, held_out()).collect() == []


def test_repeated_rows_do_not_grow_the_sample(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(8)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, quality int")
    sizes = []
    monkeypatch.setattr(quality_model, "fit_model", lambda texts, good, share: sizes.append((len(texts), int(good.sum()), share)))
    train_quality_model(docs, labels)
    hot_docs, hot_labels = docs.where("doc_id = 3"), labels.where("doc_id = 3")
    for _ in range(5):
        hot_docs, hot_labels = hot_docs.union(hot_docs), hot_labels.union(hot_labels)
    train_quality_model(docs.union(hot_docs), labels.union(hot_labels))
    assert sizes == [(8, 4, 0.5), (8, 4, 0.5)]
