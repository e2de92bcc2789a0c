"""Scoring texts with a weighted backoff automaton of word pairs learned from the corpus.

A model of all pairs grows with the corpus and fits in no single task. So documents are dealt into
batches, and each batch asks for the counts of just its own words and pairs:

1. Every batch lists its distinct words and pairs with their counts in its training documents. The
   lists are dealt by hash, added up, and the totals go back to the batches.
2. From them a batch builds its part of the automaton. States are the words seen in training. A
   state has an arc for each word that followed it, and a failure arc to the empty state, which
   knows all words. Each text is read once from left to right, carrying the state.

Smoothing is Dirichlet: P(w | v) = (count(v, w) + strength * P(w)) / (count(v) + strength).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeboat.llm.staging import Staging
from lifeboat.llm.word_hashes import mix, slices, word_hashes

BATCH_BYTES = 2 << 20
BATCHES_A_SHARE = 4
ADDED = 0.1
STRENGTH = 20.0
_END = np.uint64(0x5851F42D4C957F2D)
_PAIR_BYTES = 5


class _Tokens:
    """The words and pairs of a batch: distinct ones in share order, and each token's index."""

    def __init__(self, texts: pa.ChunkedArray, shares: int):
        words, lengths = [], []
        for chunk in texts.chunks:
            for start, end in slices(chunk):
                hashes, bounds = word_hashes(chunk.slice(start, end - start))
                words.append(np.insert(hashes, bounds[1:], _END))
                lengths.append(np.diff(bounds) + 1)
        tokens, self.lengths = np.concatenate(words), np.concatenate(lengths)
        self.last = np.cumsum(self.lengths) - 1
        self.words, self.word_of, self.word_shares = self._distinct(tokens, shares)
        follows = np.ones(len(tokens), bool)
        follows[self.last] = False
        self.pair_at = np.flatnonzero(follows)
        pairs = mix(tokens[self.pair_at] * np.uint64(3) + mix(tokens[self.pair_at + 1]))
        self.pairs, self.pair_of, self.pair_shares = self._distinct(pairs, shares)

    @staticmethod
    def _distinct(values, shares):
        found, places = np.unique(values, return_inverse=True)
        share = (found % np.uint64(shares)).astype(np.int64)
        order = np.argsort(share, kind="stable")
        moved = np.empty(len(order), np.int64)
        moved[order] = np.arange(len(order))
        return found[order], moved[places], share[order]

    def trained(self, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the distinct words and pairs in the documents marked in ``learn``."""
        use = np.repeat(learn, self.lengths)
        words = np.bincount(self.word_of[use], minlength=len(self.words))
        return words, np.bincount(self.pair_of[use[self.pair_at]], minlength=len(self.pairs))


def _short(pairs: np.ndarray) -> bytes:
    """The upper 40 bits of each pair's hash; within a share they tell pairs apart."""
    return pairs.view(np.uint8).reshape(-1, 8)[:, 8 - _PAIR_BYTES :].tobytes()


def _long(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // _PAIR_BYTES, 8), np.uint8)
    out[:, 8 - _PAIR_BYTES :] = np.frombuffer(data, np.uint8).reshape(-1, _PAIR_BYTES)
    return out.view(np.uint64).ravel()


def _bounds(shares: np.ndarray, present: np.ndarray) -> zip:
    """Where each share of ``present`` starts and ends in the sorted ``shares``."""
    return zip(np.searchsorted(shares, present), np.searchsorted(shares, present, "right"))


def _asked(shares: int):
    def run(docs: pa.Table) -> pa.Table:
        tokens = _Tokens(docs["text"], shares)
        words, pairs = (c.astype(np.uint32) for c in tokens.trained(~docs["held_out"].to_numpy()))
        present = np.union1d(tokens.word_shares, tokens.pair_shares)
        rows = [
            (tokens.words[w:w_end].tobytes(), words[w:w_end].tobytes(), _short(tokens.pairs[p:p_end]), pairs[p:p_end].tobytes())
            for (w, w_end), (p, p_end) in zip(_bounds(tokens.word_shares, present), _bounds(tokens.pair_shares, present))
        ]
        return pa.table({
            "batch": pa.array([docs["batch"][0].as_py()] * len(present), "int64"), "share": pa.array(present, "int64"),
            **{name: pa.array(c, "binary") for name, c in zip(("words", "word_counts", "pairs", "pair_counts"), zip(*rows))},
        })

    return run


def _packed(counts: np.ndarray) -> bytes:
    """Counts in the fewest bytes each that hold the largest; the length of the result tells how many."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // n}").astype(float) if n else np.empty(0)


def _totals(keys: list[np.ndarray], counts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """For each list of keys the packed sums of their counts over all lists; and the sum of each distinct key."""
    distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(places, np.frombuffer(b"".join(counts), np.uint32), len(distinct)).astype(np.uint64)
    return [_packed(part) for part in np.split(sums[places], np.cumsum([len(k) for k in keys])[:-1])], sums


def _answered(asked: pa.Table) -> pa.Table:
    column = {name: asked[name].to_pylist() for name in asked.column_names}
    words, sums = _totals([np.frombuffer(x, np.uint64) for x in column["words"]], column["word_counts"])
    pairs, _ = _totals([_long(x) for x in column["pairs"]], column["pair_counts"])
    rest = [0] * (len(words) - 1)
    return pa.table({
        "batch": asked["batch"], "share": asked["share"], "words": pa.array(words, "binary"), "pairs": pa.array(pairs, "binary"),
        "tokens": pa.array([int(sums.sum()), *rest], "int64"), "types": pa.array([int((sums > 0).sum()), *rest], "int64"),
    })


def _traversed(words: list[int], ends: list[int], unigram: list[float], failure: list[float], arcs: dict[int, float]) -> list[float]:
    """Log-probability of each text: one pass that carries the state and follows arcs or failure arcs."""
    scores, total, size = [], 0.0, len(unigram)
    state, start = size, 0
    for end in ends:
        for word in words[start : end + 1]:
            arc = arcs.get(state * size + word)
            total += failure[state] + unigram[word] if arc is None else arc
            state = word
        scores.append(total)
        total, state, start = 0.0, size, end + 1
    return scores


def _scored(shares: int, n_tokens: int, n_types: int, strength: float):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if len(docs) == 0:
            return _result(docs, [[]] * 5)
        tokens = _Tokens(docs["text"], shares)
        answers = answers.sort_by("share")
        present = answers["share"].to_numpy()
        word_counts, pair_counts = (
            np.concatenate([_unpacked(data, end - start) for data, (start, end) in zip(answers[c].to_pylist(), _bounds(shares_of, present))])
            for c, shares_of in (("words", tokens.word_shares), ("pairs", tokens.pair_shares))
        )
        share = (word_counts + ADDED) / (n_tokens + ADDED * (n_types + 1))
        unigram = np.log10(share)
        failure = np.where(word_counts > 0, np.log10(strength / (word_counts + strength)), 0.0)
        first = np.empty(len(tokens.pairs), np.int64)
        first[tokens.pair_of] = tokens.pair_at
        known = pair_counts > 0
        before, after = tokens.word_of[first[known]], tokens.word_of[first[known] + 1]
        arcs = np.log10((pair_counts[known] + strength * share[after]) / (word_counts[before] + strength))
        keys = before * len(unigram) + after
        scores = _traversed(
            tokens.word_of.tolist(), tokens.last.tolist(), unigram.tolist(), [*failure.tolist(), 0.0], dict(zip(keys.tolist(), arcs.tolist()))
        )
        starts = tokens.last - tokens.lengths + 1
        n_known = np.add.reduceat((word_counts > 0)[tokens.word_of].astype(np.int64), starts)
        base = np.add.reduceat(unigram[tokens.word_of], starts)
        return _result(docs, [tokens.lengths, n_known, np.full(len(docs), n_tokens), base, scores])

    return run


def _result(docs: pa.Table, columns) -> pa.Table:
    kinds = {"n_tokens": "int64", "n_known": "int64", "train_tokens": "int64", "base_score": "float64", "score": "float64"}
    made = {name: pa.array(values, kind) for (name, kind), values in zip(kinds.items(), columns)}
    return pa.table({"doc_id": docs["doc_id"], "held_out": docs["held_out"], **made})


def score_texts(docs: DataFrame, held_out: Column, strength: float = STRENGTH) -> DataFrame:
    """Score every text with a model of the documents that are not ``held_out``.

    Takes ``doc_id`` and ``text``; other columns are ignored. Tokens are the words, A to Z in lower case,
    and one end. Returns one row for each input row: doc_id, held_out, n_tokens, n_known (tokens seen
    in training), train_tokens, base_score (log10 probability from single tokens) and score (from the
    automaton).

    A null or empty text is just the end token. A null ``held_out`` counts as false. Repeated rows count,
    and are scored, as further documents. An empty table gives an empty result.
    """
    staging = Staging(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = size // BATCH_BYTES + 1
    shares = -(-batches // BATCHES_A_SHARE)
    dealt = docs.select(
        F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(batches)).alias("batch"),
    )
    asked = dealt.groupBy("batch").applyInArrow(
        _asked(shares), "batch long, share long, words binary, word_counts binary, pairs binary, pair_counts binary"
    )
    answers = staging.write(
        asked.groupBy("share").applyInArrow(_answered, "batch long, share long, words binary, pairs binary, tokens long, types long")
    )
    known = answers.agg(F.sum("tokens"), F.sum("types")).first()
    return dealt.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(
        _scored(shares, known[0] or 0, known[1] or 0, strength),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
