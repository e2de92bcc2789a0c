from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from lifeboat.llm.quality_rules import COMMON_WORDS, MAX_CLASS_DISTANCE, _word_histogram, common_words, jensen_shannon, judge_quality


def by_hand(text):
    data = (text or "").encode()
    words = data.split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    chars = sum(len(w.decode()) for w in words)
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), chars, sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated), failed


COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def check(docs):
    out = Counter((r.doc_id, *[r[c] for c in COLUMNS]) for r in judge_quality(docs).collect())
    assert out == Counter((r.doc_id, *by_hand(r.text)) for r in docs.select("doc_id", "text").collect())


def test_odd_rows(make_docs):
    check(make_docs([
        None, "", " \n\n ", "a", "a b c a b c", "a a a a a", "x y z " * 40000, "a\nb\na\n \n \na", "é #*$ <b> é é",
        (None, "a b c d a b c", None, None), (None, "a b c d a b c", None, None),
    ]))


@pytest.mark.parametrize("table", ["documents", "odd_documents"])
def test_whole_table(table, request):
    check(request.getfixturevalue(table))


def test_clean_documents_stay_and_junk_goes(spark, documents, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = judge_quality(documents).join(labels, "doc_id").where("not base_failed and n_words >= 100").toPandas()
    assert rows[rows.quality == 1].kept.mean() > 0.99
    assert rows[rows.quality == 0].kept.mean() < 0.5


def test_texts_without_common_words_go_by_word_distance_alone(make_docs, documents):
    learned = common_words(documents.select("lang", F.split("text", r"\s+").alias("tokens"))).where("word_lang is not null")
    common = {r.word_lang: set(r.common_words) for r in learned.collect()}
    rows = [tuple(r) for r in documents.select("doc_id", "text", "lang", "source").collect()]
    bare = []
    for lang in common:
        text = next(t for _, t, of, _ in rows if of == lang and t and len(t) > 3000 and not by_hand(t)[-1])
        # Made up for the test: a real text whose common words were taken out.
        bare.append((-1 - len(bare), " ".join(w for w in text.split() if w not in common[lang]), lang, None))
    found = judge_quality(make_docs(rows + bare)).where("doc_id < 0").collect()
    assert len(found) == len(common) >= 4
    assert all(not r.base_failed and r.class_distance < MAX_CLASS_DISTANCE and not r.kept for r in found)


def test_common_words_are_those_of_most_documents(spark):
    rows = [("x", ["b"] * 9 + [f"w{i}"]) for i in range(3)] + [("x", ["a", f"v{i}"]) for i in range(4)] + [("x", ["z"] * 99), (None, ["a", "b"]), ("y", [])]
    found = {r.word_lang: r.common_words for r in common_words(spark.createDataFrame(rows, "lang string, tokens array<string>")).collect()}
    seen = Counter(w for lang, tokens in rows if lang == "x" for w in set(tokens))
    assert found == {"x": sorted(sorted(seen, key=lambda w: (-seen[w], w))[:COMMON_WORDS]), None: ["a", "b"]}


def test_word_histogram(spark):
    rows = [(["b", "long", "a", "b", "é"], ["a", "b", "é"], 2), (["c"], ["a"], 1), ([], ["a"], 1), (["a"], None, None)]
    docs = spark.createDataFrame(rows, "tokens array<string>, common array<string>, longest int")
    counts = [r[0] for r in docs.select(_word_histogram("tokens", "common", "longest")).collect()]
    rest = [0] * (COMMON_WORDS - 3)
    assert counts == [[1, 2, 1, *rest, 1], [0, 0, 0, *rest, 1], [0, 0, 0, *rest, 0], [0, 0, 0, *rest, 1]]


def test_languages_with_hardly_any_common_words_stay(make_docs):
    letters = str.maketrans("0123456789", "aeioukstln")
    text = lambda i: " ".join(f"sana{i * 1000 + k}" for k in range(150)).translate(letters)
    docs = make_docs([(i, text(i) + " a" * (i == 1), "fi", None) for i in range(1, 30)])
    assert all(r.kept for r in judge_quality(docs).collect())


def test_distance(spark):
    row = spark.sql("SELECT array(1D, 1D, 0D) AS p, array(0D, 1D, 1D) AS q, array(0D, 0D, 0D) AS z")
    same, half, none = row.select(jensen_shannon(row.p, row.p), jensen_shannon(row.p, row.q), jensen_shannon(row.p, row.z)).first()
    assert same == 0 and np.isclose(half, np.sqrt(0.5)) and none is None


def test_empty_table(make_docs):
    assert judge_quality(make_docs([])).collect() == []
