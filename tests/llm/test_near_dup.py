import random

import numpy as np
import pytest
from lifeboat.llm import near_dup
from lifeboat.llm.near_dup import near_duplicates


def by_hand(rows, width, percent):
    """Compares every pair of texts."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((rows[i][0], len(sets[i]), smallest[group[i]]) for i in range(len(rows)))


def found(docs, **how):
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(docs, **how).collect())


def variants(rng, n):
    words = [f"w{i}" for i in range(300)]
    texts = []
    while len(texts) < n:
        base = [rng.choice(words) for _ in range(rng.randrange(1, 120))]
        for _ in range(rng.randrange(1, 9)):
            texts.append(" ".join(base))
            for _ in range(rng.randrange(0, 3)):
                base[rng.randrange(len(base))] = rng.choice(words)
            base = base + [rng.choice(words)] * rng.randrange(0, 3)
    return texts


@pytest.mark.parametrize("tile", [near_dup.TILE_SHINGLES, 100])
def test_matches_all_pairs(make_docs, monkeypatch, tile):
    monkeypatch.setattr(near_dup, "TILE_SHINGLES", tile)
    texts = variants(random.Random(5), 300)
    texts += ["", None, " \n", "a b c", "A  B c", "a b", "é a b c d", "É a b c d", texts[0].upper(), texts[7]]
    docs = make_docs(texts)
    assert found(docs, width=4, percent=85) == by_hand(list(enumerate(texts)), 4, 85)


@pytest.mark.parametrize("tile", [near_dup.TILE_SHINGLES, 300])
def test_every_link_is_counted(make_docs, monkeypatch, tile):
    monkeypatch.setattr(near_dup, "TILE_SHINGLES", tile)
    base = [f"w{i}" for i in range(60)]
    alike = [" ".join([*base, f"end{i}"]) for i in range(40)]
    texts = [*alike, alike[0], *variants(random.Random(3), 200)]
    sets = [frozenset(tuple(w[i : i + 4]) for i in range(max(len(w) - 4, 0) + 1)) for w in map(str.split, texts)]
    links = {a: sum(a != b and 100 * len(a & b) >= 85 * len(a | b) for b in set(sets)) for a in set(sets)}
    got = {r.doc_id: r.n_links for r in near_duplicates(make_docs(texts), width=4, percent=85).collect()}
    assert got[0] == got[40] == 39 and got == {i: links[s] for i, s in enumerate(sets)}


def test_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 40, rng.integers(1, 30)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for _ in range(150)]
    sets.sort(key=len)

    def groups(pairs):
        group = list(range(len(sets)))
        for i, j in pairs:
            group = [group[i] if g == group[j] else g for g in group]
        return {tuple(k for k, g in enumerate(group) if g == h) for h in set(group)}

    alike = [(i, j) for j in range(len(sets)) for i in range(j)
             if 100 * len(np.intersect1d(sets[i], sets[j])) >= 60 * len(np.union1d(sets[i], sets[j]))]
    links = near_dup.linked(sets, 60)
    assert groups(links) == groups(alike) and len(links) < len(sets)


def test_whole_table(documents):
    rows = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]
    assert found(documents, width=4, percent=85) == by_hand(rows, 4, 85)


def test_repeated_rows_and_empty_tables(make_docs):
    docs = make_docs([(4, "a b c d e f", None, None), (4, "a b c d e f", None, None), (None, "a b c d e f", "en", "a"), (2, None, None, None), (4, "other", None, None)])
    rows = sorted(near_duplicates(docs.selectExpr("*", "1 AS node", "2 AS block")).select("n_shingles", "component_id").collect())
    assert [tuple(r) for r in rows] == [(0, 2), (1, 4), (2, 4), (2, 4), (2, 4)]
    assert found(make_docs([])) == []
