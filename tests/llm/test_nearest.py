"""Neighbours found with one-bit codes against comparing every pair."""

import numpy as np
import pytest

from lifeboat.llm import nearest as near
from lifeboat.llm.staging import Staging


def brute_force(rows, asked, k):
    found = set()
    vectors = {i: np.array(v) for i, v in rows}
    for q in asked:
        cosine = lambda v: float(v @ vectors[q] / np.sqrt((v @ v) * (vectors[q] @ vectors[q])))
        best = sorted((-round(cosine(v), 12), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        found |= {(q, place, i) for place, (_, i) in enumerate(best[:k], start=1)}
    return found


def search(spark, frame, k, condition="vec_id % 10 = 0"):
    index = Staging(spark).write(near.build_index(frame))
    return near.nearest(index, index.where(condition), k)


@pytest.mark.parametrize("dimension,query_bytes", [(64, 16 << 20), (30, 30 * 8 * 20), (3, 16 << 20)])
def test_recall_and_exact_scores(spark, monkeypatch, dimension, query_bytes):
    monkeypatch.setattr(near, "QUERY_BYTES", query_bytes)
    rng = np.random.default_rng(5)
    values = rng.standard_normal((8, dimension))[rng.integers(0, 8, 1500)] + 0.3 * rng.standard_normal((1500, dimension))
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    got = search(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5), 5).collect()
    truth = brute_force(rows, range(0, 1500, 10), 5)
    assert len(got) == len(truth)
    assert len({(r.query_id, r.vec_id) for r in got} & {(q, i) for q, _, i in truth}) >= 0.98 * len(truth)
    for r in got[:50]:
        a, b = values[r.query_id], values[r.vec_id]
        assert r.score == pytest.approx(a @ b / np.sqrt((a @ a) * (b @ b)), abs=1e-12)


def test_odd_vectors_and_a_very_common_one(spark):
    # Made-up vectors: a third are equal, some unusable, some of another length, extra columns.
    common = [1.0, 2.0, -1.0]
    rows = [(i, common if i % 3 else [float(i % 7), 1.0, float(i % 11)]) for i in range(600)]
    rows += [(1000, [1.0, 2.0]), (1010, [2.0, 1.0]), (1020, [1e200, 1e-200, 1.0]), (1030, [5.0] * 9)]
    bad = [(2000, None), (2010, []), (2020, [0.0] * 3), (2030, [1.0, None, 1.0]), (2040, [1.0, float("nan"), 1.0]),
           (2050, [float("inf"), 1.0, 1.0]), (None, common)]
    frame = spark.createDataFrame([(*r, "x") for r in rows + bad], "vec_id long, embedding array<double>, code string")
    got = {(r.query_id, r["rank"], r.vec_id) for r in search(spark, frame, 4).collect()}
    asked = [i for i, _ in rows if i % 10 == 0]
    assert {g for g in got if g[0] % 3 and g[0] < 600} == {t for t in brute_force(rows, asked, 4) if t[0] % 3 and t[0] < 600}
    assert {g for g in got if g[0] >= 1000 and g[0] != 1020} == {(1000, 1, 1010), (1010, 1, 1000)}
    assert not {g[2] for g in got} & {i for i, _ in bad}


def test_empty_tables(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert search(spark, frame, 3).count() == 0
