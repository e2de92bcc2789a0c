import pytest
from lifeboat.llm.mixing import mix_sources
from pyspark.sql import functions as F


def targets_by_hand(sizes):
    """Shares the excess of full sources out again until none is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, full = 1.5 * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in full]
        rest = total - sum(full.values())
        scale = rest / sum(weight[s] for s in free) if free else 0
        above = [s for s in free if scale * weight[s] > 2 * sizes[s]]
        if not above:
            return full | {s: scale * weight[s] for s in free}
        full |= {s: 2 * sizes[s] for s in above}


def check(docs):
    out = mix_sources(docs).toPandas()
    out["source"] = out["source"].astype(object).where(out["source"].notna(), None)
    sizes = {}
    for r in docs.select("source", "text").collect():
        sizes[r.source] = sizes.get(r.source, 0) + len((r.text or "").encode().split())
    expected = targets_by_hand(sizes)
    assert len(out) == docs.count() and (out["taken"] <= 2 * out["size"]).all()
    for source, target in expected.items():
        rows = out[out["source"].isna()] if source is None else out[out["source"] == source]
        assert (rows["source_size"] == sizes[source]).all() and rows["target"].sub(target).abs().max() < 1e-6 * max(target, 1)
        shortest = rows["size"][rows["size"] > 0].min() if sizes[source] else 0
        assert abs(rows["taken"].sum() - target) <= max(shortest, 0.002 * target), source
    return out


@pytest.mark.parametrize("table", ["documents", "odd_documents"])
def test_whole_table(table, request):
    docs = request.getfixturevalue(table)
    first = check(docs).sort_values(["doc_id", "source", "size", "taken"], ignore_index=True)
    again = mix_sources(docs.repartition(7)).toPandas().sort_values(["doc_id", "source", "size", "taken"], ignore_index=True)
    assert first["taken"].tolist() == again["taken"].tolist()


def test_odd_rows(make_docs):
    texts = [(i, "w " * (i % 9 + 1), None, s) for i, s in enumerate(["b", "é", "Z", None, "b", "b"] * 30)]
    check(make_docs(texts + [(7, None, None, "only null"), (7, "", None, "b"), (None, "w", None, "b")]))


def test_base_rates_are_kept_in_proportion(make_docs):
    docs = make_docs([(i, "w " * 10, None, s) for i, s in enumerate("abc" * 400)])
    base = F.when(F.col("doc_id") % 2 == 0, 0.5).otherwise(0.25)
    out = mix_sources(docs, weights=(1.0,), share=0.6, base_rate=base).groupBy("source", F.col("doc_id") % 2).agg(F.avg("copies").alias("rate")).collect()
    assert {round(r.rate, 2) for r in out} == {0.4, 0.8}


def test_empty_table(make_docs):
    assert mix_sources(make_docs([])).collect() == []
    assert {r.taken for r in mix_sources(make_docs([None, ""])).collect()} == {0}
