import os

import corpus_pipeline
from lifeboat.llm.packing import packed_sequences
from lifeboat.workspace import ensure_checkpoint_dir
from pyspark.sql import functions as F


def test_stages_keep_columns_and_clean_documents(spark, sf01, documents, tmp_path):
    docs, labels = documents, spark.read.parquet(f"{sf01}/labels.parquet")
    counts = []
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, sf01)
        if name != "best-fit packing":
            assert out.columns == documents.columns
        out.write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        counts.append(docs.count())
        if i == 0:
            kept = labels.join(docs, "doc_id", "left_semi").groupBy("quality").count().collect()
            total = {r.quality: r["count"] for r in labels.groupBy("quality").count().collect()}
            share = {r.quality: r["count"] / total[r.quality] for r in kept}
            assert share[1] > 0.98 and share.get(0, 0) < 0.1
    assert documents.count() > counts[0] >= counts[1] > counts[2]
    assert docs.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048


def test_sequences_can_be_built_from_the_result(spark, odd_dir):
    pieces = corpus_pipeline.run(spark, odd_dir)
    filled = {r.sequence_id: r.n for r in pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()}
    assert filled == {r.sequence_id: len(r.ids) // 4 for r in packed_sequences(pieces).collect()}


def test_one_row_of_each_group_of_copies_stays(spark, make_docs):
    text, other = " ".join(f"w{i}" for i in range(60)), " ".join(f"v{i}" for i in range(60))
    rows = [(3, text), (3, text), (None, text + " end"), (None, other), (None, "alone"), (7, other + " end"), (7, "different words")]
    docs = make_docs([(i, t, "en", "a") for i, t in rows])
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, text), (None, "alone"), (7, other + " end"), (7, "different words")], key=str)


def test_mix_reaches_its_targets_with_repeated_and_missing_ids(spark, make_docs):
    docs = make_docs([(i % 3 if i % 2 else None, "word " * (1 + i % 7), "en", "abc"[i % 3]) for i in range(900)])
    words = lambda frame: {r.source: r.n for r in frame.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")).collect()}
    sizes, given = words(docs), words(corpus_pipeline.mix_by_source(spark, docs, ""))
    total = 1.5 * sum(sizes.values())
    spare = total - 2 * sizes["a"]  # source a is full; b and c share the rest 2 to 1
    for source, target in {"a": 2 * sizes["a"], "b": min(2 * sizes["b"], spare * 2 / 3)}.items():
        assert abs(given[source] - target) <= 7


def test_columns_named_like_the_classifiers_stay(spark, sf01, documents):
    docs = documents.limit(50).withColumn("score", F.lit("mine")).withColumn("predicted", F.lit(-1))
    kept = corpus_pipeline.keep_good_documents(spark, docs, sf01)
    assert kept.columns == docs.columns and {tuple(r) for r in kept.select("score", "predicted").collect()} == {("mine", -1)}


def test_run_on_odd_rows_leaves_only_its_result(spark, odd_dir):
    folder = ensure_checkpoint_dir(spark).removeprefix("file:")
    tables = lambda: {top for top, _, files in os.walk(folder) if any(f.endswith(".parquet") for f in files)}
    before = tables()
    pieces = corpus_pipeline.run(spark, odd_dir)
    assert pieces.count() > 0
    assert {os.path.dirname(f.removeprefix("file://")) for f in pieces.inputFiles()} == tables() - before


def test_stages_take_empty_tables(spark, documents, sf01):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), sf01).collect() == []
