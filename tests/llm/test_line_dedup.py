import random

import pytest
from lifeboat.llm.line_dedup import remove_repeated_runs


def by_hand(rows, min_words):
    """Tries every run of lines against every earlier place."""
    docs = {}
    for doc_id, text in sorted({r for r in rows if r[1]}, key=lambda r: (r[0] is not None, r[0] or 0)):
        lines = text.split("\n")
        docs[doc_id, text] = [(i, line) for i, line in enumerate(lines) if line.encode().split()]
    places, first = [], {}
    for key, lines in docs.items():
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(line for _, line in lines[start:end])
                if sum(len(line.encode().split()) for line in run) >= min_words:
                    if run in first:
                        places.append((key, start, end))
                    else:
                        first[run] = (key, start)
    out = {}
    for key, lines in docs.items():
        gone = {p for k, start, end in places if k == key for p in range(start, end)}
        numbers = {lines[p][0] for p in gone}
        for p in gone:
            if p + 1 in gone:
                numbers.update(range(lines[p][0], lines[p + 1][0]))
        out[key] = "\n".join(line for i, line in enumerate(key[1].split("\n")) if i not in numbers)
    return out


def test_random_lines_match_all_runs_tried(make_docs):
    rng = random.Random(3)
    pool = ["a b c", "d", "e f", "", "g h i j k l", "m n", " "]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 14))) for _ in range(40)]
    texts += [texts[0], "d\n" * 30, None, ""]
    docs = make_docs(texts)
    expected = by_hand(list(enumerate(texts)), 6)
    got = {r.doc_id: r.text for r in remove_repeated_runs(docs, min_words=6).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i] == (expected[i, text] if text else text), text


def test_first_copy_stays_and_short_lines_are_left_alone(make_docs):
    passage = " ".join(f"w{i}" for i in range(60))
    docs = make_docs([f"one\n{passage}\nyes", f"two\n{passage}\nyes", "yes", passage, passage])
    rows = {r.doc_id: r for r in remove_repeated_runs(docs).collect()}
    assert rows[0].text == f"one\n{passage}\nyes"
    assert rows[1].text == "two" and [tuple(x) for x in rows[1].removed_lines] == [(1, 2)]
    assert rows[2].text == "yes" and rows[3].text == "" == rows[4].text


def test_repeated_rows_and_extra_columns(make_docs):
    passage = " ".join(["w"] * 60)
    docs = make_docs([(1, passage, None, None), (1, passage, None, None), (None, passage, "en", "a")])
    docs = docs.selectExpr("*", "1 AS row", "2 AS rank", "3 AS _x", "4 AS removed_lines")
    rows = remove_repeated_runs(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(0, passage), (1, ""), (1, "")]
    assert {"row", "rank", "_x", "n_chars"} <= set(rows[0].asDict())


@pytest.mark.parametrize("table", ["odd_documents", "documents"])
def test_rows_and_columns_stay(table, request):
    docs = request.getfixturevalue(table)
    out = remove_repeated_runs(docs)
    assert out.columns == [*docs.columns, "removed_lines"] and out.count() == docs.count()


def test_empty_table(make_docs):
    assert remove_repeated_runs(make_docs([])).collect() == []
