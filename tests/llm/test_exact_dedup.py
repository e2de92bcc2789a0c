import hashlib
import re
from collections import Counter, defaultdict

import pytest
from lifeboat.llm import exact_dedup


def by_hand(rows):
    groups = defaultdict(list)
    flat = lambda text: re.sub("[\x20\x09-\x0d]", "", text or "")
    for doc_id, text in rows:
        groups[flat(text)].append((-len(text or ""), doc_id is not None, doc_id or 0, doc_id))
    out = []
    for doc_id, text in rows:
        group = groups[flat(text)]
        best = min(group)
        out.append((doc_id, best[3], len(group), (best[0], best[3]) == (-len(text or ""), doc_id), hashlib.sha256(flat(text).encode()).hexdigest()))
    return Counter(out)


def found(docs):
    return Counter(tuple(r) for r in exact_dedup.exact_duplicates(docs).collect())


def test_odd_rows(make_docs):
    long = "wörd 😀 " * 5000
    docs = make_docs([
        "a b", "ab", " a\tb\n", "", None, " \x0b\x0c\r", "ab ", long, long + " ", long[:-3] + "x ", long,
        (3, "", "en", "a"), (None, "ab", None, None), (None, "cd", None, None),
    ])
    assert found(docs) == by_hand([(r.doc_id, r.text) for r in docs.collect()])


def test_small_blocks_match_plain_comparison(make_docs, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BLOCK_CHARS", 2)
    texts = ["ab" * n + tail for n in range(12) for tail in ("", "a", "b", "ab")] * 2
    docs = make_docs(texts)
    assert found(docs) == by_hand(list(enumerate(texts)))


@pytest.mark.parametrize("table", ["documents", "odd_documents"])
def test_whole_table(table, request):
    docs = request.getfixturevalue(table)
    assert found(docs) == by_hand([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_empty_table(make_docs):
    assert found(make_docs([])) == Counter()


def test_clashing_columns(make_docs):
    docs = make_docs(["a", "a"]).selectExpr("*", "1 AS name", "2 AS keep_id", "3 AS flat", "4 AS row")
    assert sum(found(docs).values()) == 2
