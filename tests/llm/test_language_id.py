from itertools import product

import numpy as np
from lifeboat.llm import language_id
from lifeboat.llm.language_id import features, forward_backward, identify_languages, train_language_field
from lifeboat.llm.text import fold_of
from pyspark.sql import functions as F


def test_held_out_accuracy(documents):
    rows = identify_languages(documents, fold_of(F.col("doc_id"), 3) == 1)
    assert rows.count() == documents.count()
    held = rows.where("held_out").join(documents.select("doc_id", "lang"), "doc_id").toPandas()
    assert (held.lang_pred == held.lang).mean() > 0.99 and held.score.between(0, 1).all()


def test_probabilities_match_all_paths():
    rng = np.random.default_rng(0)
    emission, transition, lengths = rng.normal(size=(3, 4, 3)), rng.normal(size=(3, 3)), np.array([4, 3, 1])
    found, pairs = forward_backward(emission, lengths, transition)
    expected_pairs = np.zeros((3, 3))
    for i, n in enumerate(lengths):
        paths = list(product(range(3), repeat=int(n)))
        weight = np.array([np.exp(sum(emission[i, t, p[t]] for t in range(n)) + sum(transition[a, b] for a, b in zip(p, p[1:]))) for p in paths])
        weight /= weight.sum()
        for t in range(n):
            assert np.allclose(found[i, t], [sum(w for w, p in zip(weight, paths) if p[t] == k) for k in range(3)])
        for w, p in zip(weight, paths):
            for a, b in zip(p, p[1:]):
                expected_pairs[a, b] += w
    assert np.allclose(pairs, expected_pairs)


def test_code_switched_words_get_their_own_language(documents):
    field = train_language_field(documents.where("doc_id % 2 = 0"))
    pick = lambda lang: documents.where(f"doc_id % 2 = 1 AND lang = '{lang}' AND n_chars > 1500").orderBy("doc_id").first().text.lower().encode().split()[:100]
    words = pick("en") + pick("fr")
    found = field.word_languages(field.emissions(words), np.array([len(words)])).argmax(axis=1)
    truth = np.repeat([field.languages.index("en"), field.languages.index("fr")], 100)
    assert (found == truth).mean() > 0.95


def test_long_texts_and_long_words(monkeypatch):
    assert features([b"x" * 1000, b"a"]).shape[0] == 2
    field = language_id.LanguageField(["a", "b"], np.random.default_rng(0).normal(size=(language_id.BINS, 2)).astype(np.float32), np.eye(2))
    emission, lengths = field.emissions([b"w%d" % i for i in range(3000)]), np.array([0, 1, 2499, 0, 500])
    out = field.word_languages(emission, lengths)
    assert np.allclose(out.sum(axis=1), 1)
    for size in (1, 7, 499, 5000):
        monkeypatch.setattr(language_id, "STRETCH_WORDS", size)
        assert np.allclose(out, field.word_languages(emission, lengths))


def test_sample_holds_different_texts_of_each_language(make_docs, monkeypatch):
    monkeypatch.setattr(language_id, "fit_field", lambda texts, languages: (texts, languages))
    docs = make_docs([(i, f"text number {i % 8}", "en" if i % 2 else "fr", None) for i in range(400)] + [(None, None, "de", None), (1, "x", None, None)])
    texts, languages = train_language_field(docs, per_language=3)
    assert languages == ["en", "fr"] and len(texts) == 6 and len({b" ".join(words) for words, _ in texts}) == 6


def test_text_without_spaces_counts_in_full(make_docs):
    rng = np.random.default_rng(0)
    # Made up for the test: random characters of the most frequent Chinese ones, and random English words.
    chinese = lambda n: "".join(rng.choice(list("的一是不了人我在有他这中大来上国个到说们为子和你地出道也时年"), n))
    english = lambda n: " ".join(rng.choice("the of and to in is that for it was with house river people letter".split(), n))
    texts = [(i, english(200), "en", None) for i in range(20)] + [(20 + i, chinese(2000), "zh", None) for i in range(20)]
    texts += [(100, "The House of the People\n" + chinese(2000), None, None), (101, english(200) + "\n" + chinese(20), None, None)]
    rows = {r.doc_id: r.lang_pred for r in identify_languages(make_docs(texts), F.col("doc_id") >= 100).collect()}
    assert rows[100] == "zh" and rows[101] == "en"


def test_parts_of_long_words():
    word = "aé中😀" * 50
    parts = language_id.word_parts(f"Short {word}\u00a0{word} x")
    assert b"".join(parts).decode() == f"short{word}\u00a0{word}x" and all(p.decode() and len(p) <= language_id.PART_BYTES for p in parts)


def test_odd_rows(make_docs):
    texts = [(0, None, "en", None), (1, "", "en", None), (2, "12 | 34 !", "en", None), (None, "the cat", None, None), (4, "the the of", "en", None), (5, "le la les", "fr", None)]
    rows = {r.doc_id: r for r in identify_languages(make_docs(texts).selectExpr("*", "1 AS mark", "2 AS rank"), F.lit(False)).collect()}
    assert [rows[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3 and rows[None].lang_pred in ("en", "fr")
    assert identify_languages(make_docs([]), F.lit(False)).collect() == []
    alone = identify_languages(make_docs([(1, "abc", None, None), (1, "abc", None, None)]), F.lit(True)).collect()
    assert [r.lang_pred for r in alone] == ["und", "und"]
