"""Resampling equals a plain version, and ranks are exact across segments and ties."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from lifeboat.llm import resampling


def plain_features(text, width):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return words, [" ".join(words[i:i + n]) for n in range(1, width + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("width", [1, 2])
def test_equals_plain_version(spark, make_docs, width):
    texts = [f"Übung {i % 7} Wort-{i % 5} x_y " * (1 + i % 9) for i in range(300)]
    texts += [None, "", " \n.,", "É" * 5000 + " ", "a " * 300_000, *["same text twice over"] * 40]
    docs = make_docs(texts).withColumn("weight", F.lit("taken name"))
    target = make_docs(["Wort 3 übung 2", "x y", None])
    got = {r.doc_id: tuple(r[1:]) for r in resampling.resample(docs, target, 30, 4, 50, width, seed=7).collect()}
    buckets = lambda text: [crc32(f.encode()) % 50 for f in plain_features(text, width)[1]]
    have, want = Counter(), Counter()
    for t in texts:
        have.update(buckets(t))
    for t in ["Wort 3 übung 2", "x y"]:
        want.update(buckets(t))
    sizes = have.total() + 50, want.total() + 50
    gain = [math.floor(1000 * math.log((want[b] + 1) * sizes[0] / ((have[b] + 1) * sizes[1]))) for b in range(50)]
    scores = {}
    for i, t in enumerate(texts):
        found = buckets(t)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        chance = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        scores[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance))))
    order = sorted((-s[2], i) for i, s in scores.items() if len(plain_features(texts[i], width)[0]) >= 4)
    ranks = {i: place for place, (_, i) in enumerate(order[:len(order) * 30 // 100], start=1)}
    assert got == {i: (*s, ranks.get(i)) for i, s in scores.items()}


@pytest.mark.parametrize("draw", [0, 1, 777, 2000])
def test_ranks_across_segments_with_many_ties(spark, monkeypatch, tmp_path, draw):
    monkeypatch.setattr(resampling, "SEGMENT_ROWS", 100)
    rows = spark.range(2000).select((F.col("id") % 3).alias("score"), F.when(F.col("id") % 5 > 0, F.floor(F.col("id") / 4)).alias("doc_id"), F.col("id").alias("_place"))
    rows.repartition(7).write.parquet(str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows"))
    got = resampling.ranked_by_score(stored, draw, 2000).collect()
    expected = sorted(stored.collect(), key=lambda r: (-r.score, r.doc_id is None, r.doc_id or 0, r._place))
    assert {r._place: r["rank"] for r in got} == {r._place: i + 1 if i < draw else None for i, r in enumerate(expected)}


def test_empty_tables(spark, make_docs):
    assert resampling.resample(make_docs([]), make_docs([])).count() == 0
    assert resampling.resample(make_docs(["a b"] * 3), make_docs([]), 100, 1).where("rank IS NOT NULL").count() == 3
