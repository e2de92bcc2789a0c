import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from lifeboat.llm.packing import WordEncoder, pack_documents, packed_sequences, plan_steps

CAPACITY = 2048


def whole_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]


def best_fit(lengths, capacity):
    """One piece at a time, longest first, into the fullest sequence that has room."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        gap = min(fitting) if fitting else capacity
        if fitting:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)


def check(pieces, capacity):
    """Every sequence is filled from 0 on without gaps or overlaps."""
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


@settings(max_examples=150, deadline=None)
@given(st.integers(1, 40).flatmap(lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c), max_size=60))))
def test_plan_is_as_good_as_best_fit(case):
    capacity, lengths = case
    counts = {n: lengths.count(n) for n in set(lengths)}
    sequences, placed = defaultdict(list), defaultdict(int)
    for length, first, last, sequence, each, offset in plan_steps(counts, capacity):
        for rank in range(first, last + 1):
            k = rank - first
            sequences[sequence + k // each].append((offset + k % each * length, length))
            placed[length] += 1
    assert placed == counts and len(sequences) == best_fit(lengths, capacity)
    for parts in sequences.values():
        ends = [0, *[o + n for o, n in sorted(parts)]]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= capacity


@pytest.mark.parametrize("table", ["documents", "odd_documents"])
def test_whole_table_round_trip(table, request):
    docs = request.getfixturevalue(table)
    texts = docs.select("doc_id", "text").collect()
    packed = pack_documents(docs, keep_ids=True)
    pieces = packed.collect()
    expected = whole_ids([r.text for r in texts])
    assert sorted((p.doc_id or 0, p.start, p.length, p.ids_crc32) for p in pieces) == sorted(
        (r.doc_id or 0, start, len(ids[start : start + CAPACITY]), zlib.crc32(np.array(ids[start : start + CAPACITY], "<u4").tobytes()))
        for r, ids in zip(texts, expected) for start in range(0, len(ids), CAPACITY)
    )
    n = check(pieces, CAPACITY)
    assert n <= best_fit([p.length for p in pieces], CAPACITY)
    tokens = {r.sequence_id: r.ids for r in packed_sequences(packed).collect()}
    assert len(tokens) == n
    for p in pieces:
        assert tokens[p.sequence_id][4 * p.offset : 4 * (p.offset + p.length)] == p.ids


def test_punctuation_keeps_words_off_the_full_path(monkeypatch):
    """The tokenizer's full path takes several times as long for a word."""
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    full, slow = encoder._full, []
    monkeypatch.setattr(encoder, "_full", lambda words: slow.extend(words) or full(words))
    words = ["plain", "(Größe),", "cost$$$", "--", "100%", "it's", "'tis", "H\u0331"]
    assert encoder.encode(pa.array(words)).to_pylist() == full(words)
    assert slow == words[4:]
    # Words made up for the test.
    rng = random.Random(3)
    words = ["".join(rng.choices("aHtsmldvreÉßÿŸİΣµ'\"(.-_$19\u0301\u0331\x1c中", k=rng.randrange(9))) for _ in range(5000)]
    assert encoder.encode(pa.array(words)).to_pylist() == full(words)


def test_ids_are_not_gathered_in_batches(make_docs, capsys):
    """Batches of 10,000 pieces with their ids take hundreds of megabytes for each running task."""
    packed = pack_documents(make_docs(["a few words", "größer " * 3000]), keep_ids=True)
    packed.explain()
    assert "Python" not in capsys.readouterr().out
    assert all(len(p.ids) == 4 * p.length for p in packed.collect())


def test_odd_rows(make_docs):
    rng = random.Random(2)
    texts = [None, "", " \n", "é x y\x1cz", "don't stop, ÉA!", "wörter " * 30000, "ÀÖ Ÿ ßa. e\u0301t ΑΣ. İx ﬁ, ÷ × ÿ,, \xadx", "<|endoftext|>"] + ["a " * rng.randrange(9) for _ in range(4000)]
    pieces = pack_documents(make_docs([*texts, (1, "again", None, None), (None, "none", None, None)])).collect()
    check(pieces, CAPACITY)
    assert {p.length for p in pieces if p.doc_id in (0, 2)} == {1}
    got = {p.doc_id: p.length for p in pieces if p.doc_id in (3, 4, 6)}
    assert list(map(len, whole_ids(texts[3:5]))) == [got[3], got[4]]
    ids = np.array(whole_ids(texts[6:7])[0], "<u4").tobytes()
    assert next(p.ids_crc32 for p in pieces if p.doc_id == 6) == zlib.crc32(ids)
    assert pack_documents(make_docs([])).collect() == []
