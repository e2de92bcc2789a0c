import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from lifeboat.llm import lm_scoring
from lifeboat.llm.lm_scoring import score_texts
from lifeboat.llm.text import fold_of
from pyspark.sql import functions as F


def by_hand(rows, strength):
    texts = [(i, zlib.crc32(str(i).encode()) % 10 == 0, [*(t or "").encode().lower().split(), None]) for i, t in rows]
    ones = Counter(w for _, held, t in texts if not held for w in t)
    twos = Counter(p for _, held, t in texts if not held for p in zip(t, t[1:]))
    n, v = sum(ones.values()), len(ones)
    p1 = lambda w: (ones[w] + 0.1) / (n + 0.1 * (v + 1))
    out = []
    for i, held, t in texts:
        score = math.log10(p1(t[0]))
        for a, b in zip(t, t[1:]):
            score += math.log10((twos[a, b] + strength * p1(b)) / (ones[a] + strength) if ones[a] else p1(b))
        out.append((i, held, len(t), sum(ones[w] > 0 for w in t), n, sum(math.log10(p1(w)) for w in t), score))
    return sorted(out)


def check(docs):
    got = sorted(tuple(r) for r in score_texts(docs, fold_of(F.col("doc_id"), 10) == 0).collect())
    expected = by_hand([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], lm_scoring.STRENGTH)
    assert [r[:5] for r in got] == [r[:5] for r in expected]
    assert [r[5:] for r in got] == [pytest.approx(r[5:], rel=1e-9) for r in expected]


@pytest.mark.parametrize("batch_bytes", [lm_scoring.BATCH_BYTES, 50_000])
def test_whole_table(documents, monkeypatch, batch_bytes):
    monkeypatch.setattr(lm_scoring, "BATCH_BYTES", batch_bytes)
    check(documents)


def test_odd_rows(make_docs, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BATCH_BYTES", 20)
    check(make_docs([None, "", " \n", "a b A B", "É é É", "a b c " * 3000, "never seen", *["a b"] * 30]))


def test_blank_texts_only(make_docs, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BATCH_BYTES", 1000)
    check(make_docs([" " * 5000] * 5))


def test_exchanged_rows_grow_in_line_with_the_words():
    docs = lambda i: pa.table({"batch": [i], "text": pa.chunked_array([["a few words"]]), "held_out": [False]})
    assert all(len(lm_scoring._asked(shares)(docs(0))) <= 4 + 3 for shares in (1, 100, 1_000_000))


def test_counts_beyond_32_bits_stay_exact():
    counts = np.array([0, 1, 2**32 + 5], np.uint64)
    assert lm_scoring._unpacked(lm_scoring._packed(counts), 3).tolist() == counts.tolist()


def test_held_out_texts_gain_from_pairs(documents):
    held = score_texts(documents, fold_of(F.col("doc_id"), 10) == 0).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


def test_empty_table_and_null_ids(make_docs):
    assert score_texts(make_docs([]), F.lit(False)).collect() == []
    rows = score_texts(make_docs([(None, "a", None, None), (None, "a", None, None)]).selectExpr("*", "1 AS batch"), F.lit(None).cast("boolean")).collect()
    assert [(r.doc_id, r.held_out, r.train_tokens) for r in rows] == [(None, False, 4)] * 2
